"""Streaming job that cleans raw rental documents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rentalscope.domain import CLEAN_COLUMNS, RENTAL_ID
from rentalscope.operators.cleaning import READABLE, clean_or_reject_documents
from rentalscope.sources.datasets import CLEAN_SCHEMA
from rentalscope.sources.tables import RENTAL_DOCS
from rentalscope.streaming.feed import Feed


@dataclass(frozen=True)
class CleanDocumentStream:
    """Maintains a cleaned, deduplicated rentals table in ``output``.

    Rows with the same id are duplicates, so merging by id reduces to appending new ids, which
    Spark's file sink does exactly once across restarts. Malformed documents are quarantined in a
    separate partition in the same commit.
    """

    spark: SparkSession
    output: str

    def start(self, source: Feed) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        df = source.once_each(
            clean_or_reject_documents(source.read(self.spark, RENTAL_DOCS)), RENTAL_ID
        )
        writer = df.writeStream.format("parquet").partitionBy(READABLE)
        writer = writer.option("path", f"{self.output}/documents")
        return source.start(self.spark, writer, self.output)

    def read(self) -> DataFrame:
        """Return the cleaned rentals written so far."""
        return self._documents().filter(READABLE).select(*CLEAN_COLUMNS)

    def unreadable(self) -> DataFrame:
        """Return the quarantined documents with their ids."""
        return self._documents().filter(~F.col(READABLE)).select(RENTAL_ID, "doc")

    def _documents(self) -> DataFrame:
        schema = f"{CLEAN_SCHEMA}, doc string, {READABLE} boolean"
        return self.spark.read.schema(schema).parquet(f"{self.output}/documents")
