"""Film rental analytics on Spark. Every job takes its input and output locations as options."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from rentalscope.errors import RentalScopeError
from rentalscope.learning.shards import Layout
from rentalscope.operators.encoding import MAX_INDICATORS
from rentalscope.operators.sampling import TEST, VALIDATION
from rentalscope.plans import (
    datasets,
    exploration,
    extraction,
    landing,
    serving,
    training,
)
from rentalscope.plans.backtest import ACCURACY, Backtest
from rentalscope.plans.multitask import GAINS, MultitaskComparison
from rentalscope.plans.refresh import IncrementalBaseDataset
from rentalscope.plans.release import ReleaseStore
from rentalscope.plans.stages import STAGES, Project
from rentalscope.runtime import start_session
from rentalscope.sources.commits import Versions
from rentalscope.sources.datasets import CSV, PARQUET, DatasetStore
from rentalscope.sources.models import ModelStore, ScalerStore, load_serving_model
from rentalscope.streaming.documents import CleanDocumentStream
from rentalscope.streaming.feed import Feed
from rentalscope.streaming.profiles import CustomerProfileStream, FilmProfileStream
from rentalscope.streaming.revenue import DailyRevenueStream
from rentalscope.streaming.scoring import ScoringStream

log = logging.getLogger("rentalscope")

TABLE_STREAMS = {
    "documents": CleanDocumentStream,
    "films": FilmProfileStream,
    "customers": CustomerProfileStream,
    "revenue": DailyRevenueStream,
}

OPTIONS = {
    "--source": {"required": True, "help": "where the input lies"},
    "--output": {"required": True, "help": "the folder to write to"},
    "--datasets": {"required": True, "help": "the folder with the saved datasets"},
    "--models": {"required": True, "help": "the output folder of a training job"},
    "--model": {
        "required": True,
        "help": "a training job's output, or a table of saved models",
    },
    "--release": {
        "required": True,
        "help": "the folder that releases are published to",
    },
    "--stored-before": {"type": datetime.fromisoformat, "help": "in UTC unless stated"},
    "--store": {
        "required": True,
        "help": "a folder of versions, such as OUTPUT/models",
    },
    "--documents --source": {
        "help": "where the raw documents lie; a connector may need no path"
    },
    "--source-option": {
        "action": "append",
        "default": [],
        "type": lambda pair: pair.partition("=")[::2],
        "metavar": "KEY=VALUE",
        "help": "an option for Spark's reader of the documents; may be given repeatedly",
    },
    "--max-indicators": {
        "type": int,
        "default": MAX_INDICATORS,
        "help": "genres plus ratings",
    },
    "--fit-rows-per-shard": {"type": int, "default": Layout().fit_rows_per_shard},
    "--shards-per-wave": {"type": int, "default": Layout().shards_per_wave},
    "--fit-values-per-shard": {"type": int, "default": Layout().fit_values_per_shard},
    "--cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "in UTC unless stated",
    },
    "--stages": {"nargs": "+", "choices": STAGES, "default": STAGES},
    "--source-format": {
        "default": PARQUET,
        "help": "a Spark format, or dump for bare documents",
    },
    "--dataset-format": {"choices": (CSV, PARQUET), "default": CSV},
    "--export": {
        "choices": landing.EXPORTS,
        "default": "rentals",
        "help": "the source's layout",
    },
    "--select-on": {"choices": (TEST, VALIDATION), "default": TEST},
    "--table": {"choices": TABLE_STREAMS, "required": True},
    "--interval": {
        "help": "such as '1 minute'; without it, stop once the source is worked off"
    },
    "--files-per-batch": {"type": int},
    "--remember-for": {
        "help": "how long to recognise copies, such as '30 days'; default: always"
    },
    "--state-partitions": {
        "type": int,
        "help": "default: the session's shuffle partitions",
    },
}
_DOCUMENT_OPTIONS = ("--documents --source", "--source-format", "--source-option")
_LAYOUT_OPTIONS = (
    "--fit-rows-per-shard",
    "--shards-per-wave",
    "--fit-values-per-shard",
)
_STREAM_OPTIONS = (
    "--source",
    "--source-format",
    "--interval",
    "--files-per-batch",
    "--remember-for",
    "--state-partitions",
)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run the selected pipeline stages: extraction, dataset building, exploration and training."""
    settings = {
        "layout": _build_shard_layout(args),
        "max_indicators": args.max_indicators,
    }
    project = Project(spark, args.output, args.dataset_format, **settings)
    project.run(args.documents, args.stages, *_get_reader_config(args)).to_frame(
        spark
    ).show()


def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract cleaned rentals, the film catalog and the customer directory from raw documents."""
    extraction.extract(spark, args.documents, args.output, *_get_reader_config(args))


def land(spark: SparkSession, args: Namespace) -> None:
    """Load one export into the shared clean table, overwriting that export's existing rows."""
    landing.load_exports(spark, {args.export: args.source}, args.output)


def build_datasets(spark: SparkSession, args: Namespace) -> None:
    """Build the base dataset and the scaled, encoded dataset from raw documents."""
    store = DatasetStore(spark, args.output, args.dataset_format)
    datasets.build_from_documents(
        args.documents, store, *_get_reader_config(args), args.max_indicators
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge newly ingested rentals into a saved base dataset."""
    rentals = landing.read_history(spark, args.export, args.source)
    if not IncrementalBaseDataset(spark, args.output).merge(rentals):
        log.info("All rentals were known; the dataset is unchanged.")


def explore(spark: SparkSession, args: Namespace) -> None:
    """Compute and write exploratory statistics for a saved base dataset."""
    exploration.explore(DatasetStore(spark, args.datasets), args.output)


def save_scalers(spark: SparkSession, args: Namespace) -> None:
    """Fit and save the scalers, falling back to the business bounds if there is no data."""
    read_rentals = partial(landing.read_history, spark, args.export, args.source)
    datasets.save_production_scalers(read_rentals, ScalerStore(spark, args.output))


def train(spark: SparkSession, args: Namespace) -> None:
    """Train the five networks on a saved model dataset and select the best as the main model."""
    dataset_store = DatasetStore(spark, args.datasets)
    model_store = ModelStore(spark, args.output)
    training.train_and_select(
        dataset_store,
        model_store,
        layout=_build_shard_layout(args),
        select_on=args.select_on,
    )
    training.read_leaderboard(model_store).drop("location").show(truncate=False)


def search(spark: SparkSession, args: Namespace) -> None:
    """Tune hyperparameters on a saved model dataset and save the best trial as the main model."""
    dataset_store = DatasetStore(spark, args.datasets)
    trials = training.search_and_keep(
        dataset_store, ModelStore(spark, args.output), _build_shard_layout(args)
    )
    trials.show(truncate=False)


def backtest(spark: SparkSession, args: Namespace) -> None:
    """Train on rentals ingested before a cutoff time and evaluate on later rentals."""
    job = Backtest(spark, args.output)
    job.run(args.source, args.cutoff, layout=_build_shard_layout(args))
    job.read(ACCURACY).show(truncate=False)


def compare_multitask(spark: SparkSession, args: Namespace) -> None:
    """Compare one multi-task network with eight single-task networks on each task."""
    comparison = MultitaskComparison(spark, args.output)
    current_datasets = DatasetStore(spark, args.datasets).current()
    comparison.run(training.trainer_for(current_datasets, _build_shard_layout(args)))
    comparison.read(GAINS).show(truncate=False)


def report(spark: SparkSession, args: Namespace) -> None:
    """Print a training job's report as JSON."""
    training_report = ModelStore(spark, args.models).current().load_report()
    print(json.dumps(training_report, ensure_ascii=False, indent=2))


def publish_profiles(spark: SparkSession, args: Namespace) -> None:
    """Publish the film and customer listings from rentals with subdocuments."""
    serving.Listings(spark, args.output).publish(args.source)


def publish_document_profiles(spark: SparkSession, args: Namespace) -> None:
    """Publish the film and customer listings from raw documents."""
    serving.DocumentListings(spark, args.output).publish(
        args.documents, *_get_reader_config(args)
    )


def publish_release(spark: SparkSession, args: Namespace) -> None:
    """Atomically publish a model, its scalers and the profiles built from a rental history."""
    model = load_serving_model(spark, args.model)
    ReleaseStore(spark, args.release).publish(args.source, model, args.stored_before)


def score_forms(spark: SparkSession, args: Namespace) -> None:
    """Score a log of form submissions with the current release."""
    ReleaseStore(spark, args.release).score_forms(
        args.source, args.output, args.source_format
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Batch-score a log of prediction requests."""
    serving.score_requests(
        spark, args.source, args.model, args.output, args.source_format
    )


def score_stream(spark: SparkSession, args: Namespace) -> None:
    """Score prediction requests from a file stream."""
    ScoringStream(spark, args.output, args.model).start(
        _build_stream_config(args)
    ).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from a file stream."""
    TABLE_STREAMS[args.table](spark, args.output).start(
        _build_stream_config(args)
    ).awaitTermination()


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back models, scalers, listings or a release to the previous version."""
    version_store = Versions(spark, args.store)
    version_store.roll_back()
    log.info("In service again: %s", version_store.current())


def _get_reader_config(args: Namespace) -> tuple[str, dict[str, str]]:
    return args.source_format, dict(args.source_option)


def _build_shard_layout(args: Namespace) -> Layout:
    return Layout(
        args.fit_rows_per_shard, args.shards_per_wave, args.fit_values_per_shard
    )


def _build_stream_config(args: Namespace) -> Feed:
    return Feed(
        args.source,
        args.source_format,
        args.files_per_batch,
        args.interval,
        args.remember_for,
        args.state_partitions,
    )


COMMANDS = {
    run: (
        *_DOCUMENT_OPTIONS,
        "--output",
        "--stages",
        "--dataset-format",
        "--max-indicators",
        *_LAYOUT_OPTIONS,
    ),
    extract: (*_DOCUMENT_OPTIONS, "--output"),
    land: ("--source", "--output", "--export"),
    build_datasets: (
        *_DOCUMENT_OPTIONS,
        "--output",
        "--dataset-format",
        "--max-indicators",
    ),
    refresh: ("--source", "--output", "--export"),
    explore: ("--datasets", "--output"),
    save_scalers: ("--source", "--output", "--export"),
    train: ("--datasets", "--output", "--select-on", *_LAYOUT_OPTIONS),
    search: ("--datasets", "--output", *_LAYOUT_OPTIONS),
    backtest: ("--source", "--cutoff", "--output", *_LAYOUT_OPTIONS),
    compare_multitask: ("--datasets", "--output", *_LAYOUT_OPTIONS),
    report: ("--models",),
    publish_profiles: ("--source", "--output"),
    publish_document_profiles: (*_DOCUMENT_OPTIONS, "--output"),
    publish_release: ("--source", "--model", "--release", "--stored-before"),
    score_forms: ("--source", "--release", "--output", "--source-format"),
    score: ("--source", "--model", "--output", "--source-format"),
    score_stream: (*_STREAM_OPTIONS, "--model", "--output"),
    stream: (*_STREAM_OPTIONS, "--table", "--output"),
    roll_back: ("--store",),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="rentalscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(*option.split(), **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On a user-actionable error, log the message and return exit code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or start_session(), args)
    except RentalScopeError as error:
        log.error("%s", error)
        return 1
    return 0
