"""Storage for models, scalers and training reports.

Each model is saved as a single-row Parquet table with the ``SAVED_MODELS`` schema, so any code
that serves from that table can also serve a training job's main model.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import SparkSession

from rentalscope.errors import MissingInputError
from rentalscope.learning.model import MODELS_PER_GROUP, Model
from rentalscope.operators.encoding import get_input_scales
from rentalscope.operators.scaling import Scale
from rentalscope.runtime import run_concurrently, create_local_df
from rentalscope.sources import files
from rentalscope.sources.commits import Versions
from rentalscope.sources.tables import SAVED_MODELS

_MISSING_MODEL_HINT = "Run the 'training' stage first."


@dataclass(frozen=True)
class SavedModels:
    """An iterable of a table's models, ordered by number and fetched ``per_fetch`` at a time."""

    spark: SparkSession
    location: str
    per_fetch: int = MODELS_PER_GROUP

    def __iter__(self) -> Iterator[Model]:
        files.require_exists(
            self.spark, self.location, "saved model", _MISSING_MODEL_HINT
        )
        models_df = SAVED_MODELS.read(self.spark, self.location)
        key_col = SAVED_MODELS.key
        remaining_df = models_df
        while True:
            records = (
                remaining_df.orderBy(key_col)
                .limit(self.per_fetch)
                .toArrow()
                .to_pylist()
            )
            if not records and remaining_df is models_df:
                raise MissingInputError(
                    f"No saved model at {self.location}. {_MISSING_MODEL_HINT}"
                )
            yield from map(Model.from_record, records)
            if len(records) < self.per_fetch:
                return
            remaining_df = models_df.filter(models_df[key_col] > records[-1][key_col])


def load_serving_model(spark: SparkSession, location: str) -> Model:
    """Load the main model from a training output folder, or a table's lowest-numbered model."""
    files.require_exists(spark, location, "saved model", _MISSING_MODEL_HINT)
    if version_folder := ModelStore(spark, location).versions.current():
        return ModelVersion(spark, version_folder).load_main()
    return next(iter(SavedModels(spark, location, per_fetch=1)))


def save_model(spark: SparkSession, model: Model, location: str) -> None:
    """Write a model with its feature order, scaling and vocabularies to a new location."""
    create_local_df(
        spark, [model.to_record().values()], SAVED_MODELS.schema
    ).write.parquet(location)


@dataclass(frozen=True)
class ModelVersion:
    """A folder holding a main model, its scalers, the candidate models and the training report."""

    spark: SparkSession
    folder: str

    @property
    def main_model(self) -> str:
        """The path of the model used for serving."""
        return f"{self.folder}/modelo_principal"

    def candidate(self, model: Model) -> str:
        """Return a candidate model's path, built from its number and name."""
        return f"{self.folder}/modelo_v{model.number}_{files.sanitize_file_name(model.name.lower())}"

    def save_candidates(self, candidates: Iterable[Model]) -> None:
        """Save the candidate models in batches to limit memory usage."""
        for batch in batched(candidates, MODELS_PER_GROUP):
            save_actions = [
                partial(save_model, self.spark, m, self.candidate(m)) for m in batch
            ]
            run_concurrently(self.spark, *save_actions)

    def save_main(self, model: Model, scales: Sequence[Scale] | None = None) -> None:
        """Save the main model and its scalers, which by default are derived from its inputs."""
        save_model(self.spark, model, self.main_model)
        self.save_scales(scales or get_input_scales(model.inputs))

    def load_main(self) -> Model:
        """Load the main model."""
        return next(iter(SavedModels(self.spark, self.main_model, per_fetch=1)))

    def save_scales(self, scales: Sequence[Scale]) -> None:
        """Save the z-score and min-max scalers."""
        files.write_json(
            self.spark, f"{self.folder}/scalers.json", [s._asdict() for s in scales]
        )

    def load_scales(self) -> list[Scale]:
        """Load the saved scalers so they can be applied without refitting."""
        return [Scale(**scale) for scale in self._read("scalers.json", "saved scalers")]

    def save_report(self, report: dict) -> None:
        """Save the training report."""
        files.write_json(self.spark, f"{self.folder}/training_report.json", report)

    def load_report(self) -> dict:
        """Load the training report."""
        return self._read("training_report.json", "training report")

    def _read(self, file_name: str, description: str):
        files.require_exists(
            self.spark, f"{self.folder}/{file_name}", description, _MISSING_MODEL_HINT
        )
        return files.read_json(self.spark, f"{self.folder}/{file_name}")


@dataclass(frozen=True)
class ModelStore:
    """A versioned model store, written by training and read by serving.

    Models, scalers and the report are published in one atomic commit, so the report and scalers
    always match the main model, even after a failed run.
    """

    spark: SparkSession
    folder: str

    @property
    def versions(self) -> Versions:
        """The version history of promoted models."""
        return Versions(self.spark, f"{self.folder}/models")

    @contextmanager
    def new_version(self) -> Iterator[ModelVersion]:
        """Yield a new version to write to, and promote it to current on success."""
        with self.versions.publishing() as folder:
            yield ModelVersion(self.spark, folder)

    def current(self) -> ModelVersion:
        """Return the most recently promoted version. Later promotions do not affect it."""
        if not (folder := self.versions.current()):
            raise MissingInputError(
                f"No model or training report at {self.folder}. {_MISSING_MODEL_HINT}"
            )
        return ModelVersion(self.spark, folder)


@dataclass(frozen=True)
class ScalerStore:
    """A store for scalers fitted without a model. They never overwrite a main model's scalers."""

    spark: SparkSession
    folder: str

    def save_scales(self, scales: Sequence[Scale]) -> None:
        """Publish the z-score and min-max scalers as the new current version."""
        with self._versions.publishing() as folder:
            ModelVersion(self.spark, folder).save_scales(scales)

    def load_scales(self) -> list[Scale]:
        """Load the latest published scalers so they can be applied without refitting."""
        if not (folder := self._versions.current()):
            raise MissingInputError(
                f"No saved scalers at {self.folder}. Run 'save-scalers' first."
            )
        return ModelVersion(self.spark, folder).load_scales()

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, f"{self.folder}/scalers")
