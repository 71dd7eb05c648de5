"""Spark session management, checkpointing, materialization and concurrent job submission."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentalscope.domain import RENTAL_ID
from rentalscope.errors import RentalScopeError
from rentalscope.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Default config for sessions created by this library. None of these settings affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_lock = threading.Lock()
_settings_lock = threading.Lock()
# Maps (session, config key) to the original value, followed by each active override in order.
_overrides: dict[tuple, dict] = {}


def start_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("rentalscope")
    builder = builder.config(map={**SESSION_DEFAULTS, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder under the shared ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            sc.setCheckpointDir(shared_dir or _local_checkpoint_folder(sc.master))
        return sc.getCheckpointDir()


def _local_checkpoint_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RentalScopeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors of {master} can reach."
        )
    folder = tempfile.mkdtemp(prefix="rentalscope-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_folder(spark: SparkSession, name: str) -> str:
    """Return an unused path on shared storage, in a new folder deleted on application exit."""
    return f"{files.create_temp_folder(spark, get_checkpoint_folder(spark))}/{name}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary folder on shared storage that is deleted when the context exits."""
    with files.short_lived_folder(spark, get_checkpoint_folder(spark)) as folder:
        yield folder


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values.

    Contexts may overlap across threads. The last one to exit restores the original values.
    """
    token = object()
    with _settings_lock:
        for key, value in settings.items():
            _overrides.setdefault((spark, key), {None: spark.conf.get(key, None)})[
                token
            ] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                values_by_token = _overrides[spark, key]
                del values_by_token[token]
                *previous_values, value = values_by_token.values()
                if not previous_values:
                    del _overrides[spark, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitioning."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, scratch_dir: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute the aggregate expressions in ``metrics`` in the same pass.

    If ``scratch_dir`` (from ``scratch_space``) is given, ``df`` is materialized there instead, so
    its files are deleted along with that folder.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    )
    return (
        materialize(observed_df, scratch_dir)
        if scratch_dir
        else checkpoint(observed_df)
    ), observation.get


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    Prefer this to a checkpoint for rental-level data, since later reads get column pruning. The
    table is deleted with ``scratch_dir`` (from ``scratch_space``), or else on application exit.
    """
    spark = df.sparkSession
    folder = (
        f"{scratch_dir}/table-{uuid.uuid4().hex}"
        if scratch_dir
        else new_scratch_folder(spark, "table")
    )
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def spread(df: DataFrame, keys: Sequence[str] = (RENTAL_ID,)) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs are returned unchanged. A single Parquet row group is not splittable, so it would
    otherwise run as one task. If the keys are not unique, pass ``keys=()`` to use round-robin.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys) if files.is_small_input(df, num_cores) else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This lets the scheduler use cores that would sit idle while one job's last tasks finish.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so evaluating it starts no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
