"""Batch serving: publish the film and customer listings and score logged requests."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.errors import InputError, NoRentalsError, reading_input
from rentalscope.learning import scoring
from rentalscope.operators import profiles, requests
from rentalscope.operators.copies import without_copies
from rentalscope.operators.ordering import with_row_number
from rentalscope.runtime import run_concurrently, create_local_df, materialize, spread
from rentalscope.sources import files, tables
from rentalscope.sources.commits import Versions
from rentalscope.sources.documents import read_documents
from rentalscope.sources.models import load_serving_model

log = logging.getLogger(__name__)

RESPONSES = "responses"

# Columns shared by the entries of both listings.
ENTRY_COLUMNS = ("listing", "entity_id", "position", "display_name", "rentals")

# Column type overrides for profiles built from raw documents.
_DOCUMENT_TYPES = {
    **dict.fromkeys([d.FILM_ID, d.CUSTOMER_ID], "string"),
    **dict.fromkeys(["duracion", "cantidad_actores"], "double"),
}


class Listing(NamedTuple):
    """A published profile table, with its schema and id, display name and rental count columns."""

    name: str
    schema: str
    entity_id: str
    display_name: str
    rentals: str

    def numbered(self, profiles_df: DataFrame) -> DataFrame:
        """Add a ``position`` column, ordered by name in code point order with ties broken by id."""
        return with_row_number(profiles_df, [self.display_name, self.entity_id])


FILM_LISTING = Listing(
    "peliculas", profiles.FILM_PROFILE_SCHEMA, d.FILM_ID, "titulo", "veces_alquilada"
)
CUSTOMER_LISTING = Listing(
    "clientes",
    profiles.CUSTOMER_PROFILE_SCHEMA,
    d.CUSTOMER_ID,
    "nombre_completo",
    "alquileres",
)


def build_numbered_profiles(nested_rentals: DataFrame) -> list[DataFrame]:
    """Build film and customer profiles from nested rentals, each with a ``position`` column."""
    return run_concurrently(
        nested_rentals.sparkSession,
        lambda: FILM_LISTING.numbered(profiles.build_film_profiles(nested_rentals)),
        lambda: CUSTOMER_LISTING.numbered(
            profiles.build_customer_profiles(nested_rentals)
        ),
    )


@dataclass(frozen=True)
class ListingPair:
    """Film and customer listings built from the same rental history and stored as JSON Lines.

    Rows are sorted when the files are read in filename order. Without a ``folder``, the listings
    are unavailable and read as empty. ``types`` overrides column types.
    """

    spark: SparkSession
    folder: str | None
    types: Mapping[str, str] = field(default_factory=dict)

    def write(self, films: DataFrame, customers: DataFrame) -> list[int]:
        """Write the results of ``build_numbered_profiles`` and return their row counts."""
        writes = partial(self._write, FILM_LISTING, films), partial(
            self._write, CUSTOMER_LISTING, customers
        )
        return run_concurrently(self.spark, *writes)

    def read(self, listing: Listing) -> DataFrame:
        """Read the profiles of one listing, including their ``position``."""
        columns = map(str.split, f"position bigint, {listing.schema}".split(","))
        schema = ", ".join(
            f"{name} {self.types.get(name, default_type)}"
            for name, default_type in columns
        )
        if not self.folder:
            return create_local_df(self.spark, [], schema)
        files.require_exists(
            self.spark, f"{self.folder}/{listing.name}", f"listing of {listing.name}"
        )
        return self.spark.read.json(
            f"{self.folder}/{listing.name}", schema, mode="FAILFAST"
        )

    def entries(self) -> DataFrame:
        """Union both listings, with each profile as a JSON record and as separate columns."""

        def read_entries(listing: Listing) -> DataFrame:
            listing_df = self.read(listing)
            common_columns = (
                listing.entity_id,
                "position",
                listing.display_name,
                listing.rentals,
            )
            return listing_df.select(
                F.lit(listing.name).alias("listing"),
                *[
                    F.col(column).alias(alias)
                    for column, alias in zip(
                        common_columns, ENTRY_COLUMNS[1:], strict=True
                    )
                ],
                F.to_json(F.struct(*listing_df.drop("position").columns)).alias(
                    "record"
                ),
                *listing_df.drop(*common_columns).columns,
            )

        return read_entries(FILM_LISTING).unionByName(
            read_entries(CUSTOMER_LISTING), allowMissingColumns=True
        )

    def fill_forms(self, forms: DataFrame) -> DataFrame:
        """Enrich forms with the published profiles, using the defaults where none matches."""
        films, customers = (
            self.read(listing).drop("position")
            for listing in (FILM_LISTING, CUSTOMER_LISTING)
        )
        return requests.fill_forms(forms, films, customers)

    def _write(self, listing: Listing, numbered_df: DataFrame) -> int:
        observation = Observation()
        sorted_df = numbered_df.orderBy("position").observe(
            observation, F.count("*").alias("entries")
        )
        sorted_df.write.json(f"{self.folder}/{listing.name}")
        return observation.get["entries"]


@dataclass(frozen=True)
class Listings:
    """Versioned film and customer listings, always replaced together in one commit."""

    spark: SparkSession
    folder: str

    @property
    def versions(self) -> Versions:
        """The version history of the listings."""
        return Versions(self.spark, f"{self.folder}/listings")

    def publish(self, source: str) -> bool:
        """Replace both listings with profiles built from the nested rentals at ``source``.

        Requests can be scored without the listings, so an empty or unreadable source does not
        raise: this logs a warning, keeps the previous listings and returns False.
        """
        return self._publish(lambda: tables.NESTED_RENTALS.read(self.spark, source))

    def current(self) -> ListingPair:
        """Return a snapshot of the latest listings, if any. Later versions do not affect it."""
        return ListingPair(self.spark, self.versions.current())

    def _publish(self, read_rentals: Callable[[], DataFrame]) -> bool:
        try:
            with reading_input():
                nested_rentals = read_rentals()
                if nested_rentals.isEmpty():
                    raise NoRentalsError("The source has no readable rental.")
                films, customers = build_numbered_profiles(nested_rentals)
        except InputError as exc:
            log.warning("The film and customer lookups are unavailable: %s", exc)
            return False
        with self.versions.publishing() as folder:
            row_counts = ListingPair(self.spark, folder).write(films, customers)
        log.info("Published %d films and %d customers", *row_counts)
        return True


class DocumentListings(Listings):
    """Listings built from the raw training documents, with string ids and fractional numbers."""

    def publish(
        self,
        source: str | None = None,
        source_format: str = "parquet",
        source_options: Mapping[str, str] | None = None,
    ) -> bool:
        """Like ``Listings.publish``, but for any source that ``read_documents`` supports."""
        read_source = partial(
            read_documents, self.spark, source, source_format, source_options
        )
        return self._publish(
            lambda: materialize(profiles.parse_nested_rentals(read_source()))
        )

    def current(self) -> ListingPair:
        return replace(super().current(), types=_DOCUMENT_TYPES)


def score_requests(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    source_format: str = "parquet",
) -> DataFrame:
    """Score the requests at ``source``, write one JSON response each and return the responses.

    ``model`` is passed to ``load_serving_model`` and is loaded and validated before scoring starts.
    The previous responses are replaced only after all new ones are written.
    """
    serving_model = load_serving_model(spark, model)
    requests_df = tables.SCORE_REQUESTS.read(spark, source, source_format)
    validated_df = spread(
        without_copies(requests.validate(requests_df), d.REQUEST_ID), [d.REQUEST_ID]
    )
    with Versions(spark, f"{output}/{RESPONSES}").publishing() as folder:
        scoring.build_responses(validated_df, serving_model).write.json(folder)
    return read_responses(spark, output)


def resolve_responses_folder(spark: SparkSession, output: str) -> str:
    """Return the latest batch responses folder under ``output``, or else the streaming one."""
    versions = Versions(spark, f"{output}/{RESPONSES}")
    return versions.current() or versions.folder


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read the responses that a batch or streaming scoring job wrote to ``output``."""
    folder = resolve_responses_folder(spark, output)
    return spark.read.json(folder, scoring.RESPONSE_SCHEMA, mode="FAILFAST")
