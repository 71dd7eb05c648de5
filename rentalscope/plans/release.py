"""Releases: deploy a model, its scalers and both lookup tables atomically.

Forms are enriched from the profiles and then scaled for the model, so mixing artifacts from
different versions would give predictions that match no release. Each release is therefore staged
and then activated in a single commit, and readers stay pinned to the release they loaded.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.errors import MissingInputError, reading_input
from rentalscope.learning import scoring
from rentalscope.learning.evaluation import MODEL_NO
from rentalscope.learning.model import Model
from rentalscope.operators.encoding import build_request_features
from rentalscope.operators.requests import CUSTOMER_FOUND, FILM_FOUND
from rentalscope.operators.scaling import Scale
from rentalscope.plans.serving import (
    CUSTOMER_LISTING,
    FILM_LISTING,
    ListingPair,
    build_numbered_profiles,
)
from rentalscope.sources import tables
from rentalscope.sources.commits import Versions
from rentalscope.sources.models import ModelVersion

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Release:
    """A snapshot of one release, unaffected by versions published after it was loaded."""

    model: Model
    scales: list[Scale]
    listings: ListingPair

    def answer(self, forms: DataFrame) -> DataFrame:
        """Return each form's lookup results, eight ``predicted`` classes and their probabilities.

        Forms are deduplicated, and null or unknown ids fall back to defaults. Nothing is refitted.
        """
        return scoring.score(self.listings.fill_forms(forms), self.model).select(
            d.REQUEST_ID,
            F.lit(self.model.number).cast("bigint").alias(MODEL_NO),
            FILM_FOUND,
            CUSTOMER_FOUND,
            d.FILM_RENTALS,
            d.CUSTOMER_RENTALS,
            F.array(*scoring.predicted_class_columns()).alias(scoring.PREDICTED),
            F.array(
                *[
                    F.array_max(scoring.get_task_probabilities(task))
                    for task in d.LABELS
                ]
            ).alias("confidence"),
        )


@dataclass(frozen=True)
class ReleaseStore:
    """Versioned releases in ``folder``. The latest complete release is the active one."""

    spark: SparkSession
    folder: str

    @property
    def versions(self) -> Versions:
        """The version history of the releases."""
        return Versions(self.spark, f"{self.folder}/releases")

    def publish(
        self, source: str, model: Model, stored_before: datetime | None = None
    ) -> None:
        """Deploy ``model`` with profiles built from the nested rentals at ``source``.

        ``stored_before`` (UTC if naive) excludes later rentals. With no rentals, the lookup tables
        are empty. Any failure is raised and leaves the previous release active.
        """
        # Fail before deployment if the model needs an input that forms do not provide.
        build_request_features(model.inputs)
        rentals = tables.NESTED_RENTALS.read(self.spark, source)
        if stored_before:
            cutoff = stored_before.replace(tzinfo=stored_before.tzinfo or UTC)
            rentals = rentals.filter(F.col("stored_at") < cutoff)
        with self.versions.publishing() as folder, reading_input():
            row_counts = ListingPair(self.spark, folder).write(
                *build_numbered_profiles(rentals)
            )
            ModelVersion(self.spark, folder).save_main(model)
        log.info(
            "In service: model %s with %d films and %d customers",
            model.name,
            *row_counts,
        )

    def load(self) -> Release:
        """Load the active release. Raise if there is none or one of its artifacts is missing."""
        if not (folder := self.versions.current()):
            raise MissingInputError(
                f"No complete release at {self.folder}. Publish one first."
            )
        model_version = ModelVersion(self.spark, folder)
        listings = ListingPair(self.spark, folder)
        for listing in (FILM_LISTING, CUSTOMER_LISTING):
            listings.read(listing)
        return Release(model_version.load_main(), model_version.load_scales(), listings)

    def score_forms(
        self, source: str, output: str, source_format: str = "parquet"
    ) -> DataFrame:
        """Score the forms at ``source``, replace the previous JSON output and return the result."""
        predictions = self.load().answer(
            tables.FORM_REQUESTS.read(self.spark, source, source_format)
        )
        with Versions(self.spark, f"{output}/answers").publishing() as folder:
            predictions.write.json(folder)
        log.info("Answers written to %s", folder)
        return self.spark.read.json(folder, predictions.schema)
