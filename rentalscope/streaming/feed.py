"""Shared streaming utilities: file ingestion, deduplication and checkpointed queries."""

import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rentalscope.runtime import session_settings
from rentalscope.sources.tables import Table

# Deduplication state outgrows the heap, so use RocksDB unless the session configures otherwise.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """An input directory and the settings a streaming job uses to consume it.

    Without a trigger ``interval`` such as '1 minute', a job processes the available files and stops;
    restarting resumes from the checkpoint. Deduplication state never expires by default, so
    duplicates are detected however late they arrive. If they arrive within a known delay, such as
    '30 days', set ``remember_for`` to bound the state. ``state_partitions`` overrides the session's
    shuffle partition count, which may be far too high for small micro-batches; Spark fixes this
    count when the query first starts.
    """

    inbox: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    interval: str | None = None
    remember_for: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the input directory as a stream with the declared schema of ``table``."""
        return table.stream(spark, self.inbox, self.file_format, self.files_per_batch)

    def once_each(self, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate by ``key``, keeping the first arrival and all rows with a null key."""
        surrogate_key = F.when(F.col(key).isNull(), F.expr("uuid()"))
        df = _deduplicate_within_arrow_batches(df, key).withColumn(
            "stand_in", surrogate_key
        )
        dedup_keys = [key, "stand_in"]
        if self.remember_for is None:
            return df.dropDuplicates(dedup_keys).drop("stand_in")
        # Watermark on processing time so that no row is ever dropped as late data.
        timestamped_df = df.withColumn("arrived_at", F.current_timestamp())
        watermarked_df = timestamped_df.withWatermark("arrived_at", self.remember_for)
        return watermarked_df.dropDuplicatesWithinWatermark(dedup_keys).drop(
            "stand_in", "arrived_at"
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, output_dir: str
    ) -> StreamingQuery:
        """Start a query that checkpoints under ``output_dir``, alongside the tables it writes."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{output_dir}/checkpoint"
        )
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session settings at startup, so they can be restored afterwards.
        with _settings_lock, session_settings(spark, settings):
            return writer.start()


def foreach_batch_writer(
    df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each micro-batch's new or updated rows and its id.

    Each batch is fully materialized first. This commits the streaming state exactly once, whether
    ``batch_fn`` reads the batch several times or, on a replay, not at all.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist().count()
        try:
            batch_fn(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    return df.writeStream.outputMode("update").foreachBatch(process_batch)


def _deduplicate_within_arrow_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per non-null key in each Arrow batch, and all rows with a null key.

    Streaming deduplication has no map-side combine, so without this step a retry storm of one row
    would be shuffled to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]).drop_null(), batch[key]))
            if batch[key].null_count:
                yield batch.filter(batch[key].is_null())

    return df.mapInArrow(deduplicate_batches, df.schema)
