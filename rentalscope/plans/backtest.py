"""Backtesting: train on the rentals stored before a cutoff and predict all later ones.

A random split overestimates accuracy, because the history features of a test rental leak data from
later rentals. Here each later rental is scored using only the history available at serving time.
The trained model is saved with the backtest and is never promoted to the main model.
"""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalscope import domain as d
from rentalscope.errors import MissingInputError, NoRentalsError
from rentalscope.learning import evaluation, scoring
from rentalscope.learning.evaluation import ACTUAL
from rentalscope.learning.scoring import PREDICTED, TASK
from rentalscope.learning.shards import Layout
from rentalscope.learning.training import BASE, Architecture, Trainer
from rentalscope.operators import cleaning, features, requests
from rentalscope.operators.encoding import DESCRIPTIVE_COLUMNS, Encoder
from rentalscope.operators.sampling import TEST
from rentalscope.runtime import run_concurrently, materialize, spread
from rentalscope.sources import tables
from rentalscope.sources.commits import CommitLog
from rentalscope.sources.models import save_model

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"
ACCURACY = "accuracy"
MODEL = "backtest_model"
HOLDOUT = "later"

_HISTORY_FEATURES = (
    d.FILM_RENTALS,
    d.CUSTOMER_RENTALS,
    d.GENRE_VARIETY,
    d.CAST_POPULARITY,
)
# The fit, validation and test subsets each need at least one rental.
_MIN_RENTALS = 3


@dataclass(frozen=True)
class Backtest:
    """A backtest whose predictions, accuracy and model are committed together in ``folder``."""

    spark: SparkSession
    folder: str

    def run(
        self,
        source: str,
        cutoff: datetime,
        architecture: Architecture = BASE,
        layout: Layout = Layout(),
    ) -> None:
        """Run a backtest on the flat export at ``source``. A naive ``cutoff`` is treated as UTC."""
        flat_df = tables.RENTALS.read(self.spark, source)
        is_before_cutoff = F.col("stored_at") < F.lit(
            cutoff.replace(tzinfo=cutoff.tzinfo or UTC)
        )
        history_df = cleaning.clean_typed(flat_df.filter(is_before_cutoff))
        holdout_df = cleaning.clean_typed(
            flat_df.filter(~is_before_cutoff | F.col("stored_at").isNull())
        )
        if history_df.limit(_MIN_RENTALS).count() < _MIN_RENTALS:
            raise NoRentalsError(
                f"Too few rentals were stored before {cutoff} to train on."
            )

        base_df, holdout_features, holdout_labels = run_concurrently(
            self.spark,
            lambda: materialize(
                spread(
                    features.build_base_dataset(history_df).drop(*DESCRIPTIVE_COLUMNS)
                )
            ),
            lambda: features.with_serving_predictors(spread(holdout_df), history_df),
            lambda: features.with_labels(
                holdout_df, within=cleaning.clean_typed(flat_df)
            ),
        )
        encoder = Encoder.fit(base_df)
        trainer = Trainer(encoder.model_dataset(base_df), encoder.inputs, layout=layout)
        model = trainer.train(architecture)[0].model
        commit_log = CommitLog(self.spark, self.folder)
        run_id = commit_log.new_part("run")
        save_model(self.spark, model, commit_log.location(f"{run_id}/{MODEL}"))

        scored_df = scoring.score(
            requests.rentals_to_requests(holdout_features), model
        ).select(
            d.RENTAL_ID,
            *_HISTORY_FEATURES,
            F.array(*scoring.predicted_class_columns()).alias(PREDICTED),
        )
        actual_df = holdout_labels.select(d.RENTAL_ID, F.array(*d.LABELS).alias(ACTUAL))
        columns = d.RENTAL_ID, *_HISTORY_FEATURES, ACTUAL, PREDICTED
        predictions_path = commit_log.location(f"{run_id}/{PREDICTIONS}")
        scored_df.join(actual_df, d.RENTAL_ID).select(*columns).write.parquet(
            predictions_path
        )

        test_df = base_df.filter(trainer.split.subset == TEST)
        confusion_df = evaluation.confusion(test_df, [model], F.lit(TEST)).unionByName(
            evaluation.confusion_of_classes(
                self.spark.read.parquet(predictions_path), HOLDOUT
            ),
            allowMissingColumns=True,
        )
        accuracies = [
            evaluation.accuracy_on(s).alias(f"{s}_accuracy") for s in (TEST, HOLDOUT)
        ]
        confusion_df.groupBy(TASK).agg(*accuracies).write.parquet(
            commit_log.location(f"{run_id}/{ACCURACY}")
        )
        commit_log.commit(
            run_id,
            {"run": run_id, "cutoff": cutoff.isoformat(), "layout": layout._asdict()},
        )
        log.info("Backtest from %s written to %s", cutoff, commit_log.location(run_id))

    def read(self, table: str = PREDICTIONS) -> DataFrame:
        """Read the latest run's ``PREDICTIONS`` (per holdout rental) or ``ACCURACY`` (per task)."""
        commit_log = CommitLog(self.spark, self.folder)
        if not (manifest := commit_log.latest()):
            raise MissingInputError(f"No backtest at {self.folder}. Run one first.")
        return self.spark.read.parquet(
            commit_log.location(f"{manifest['run']}/{table}")
        )
