"""Streaming job that aggregates revenue by day and genre."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rentalscope import domain as d
from rentalscope.operators.cleaning import clean_typed
from rentalscope.operators.reports import compute_daily_revenue
from rentalscope.sources.tables import RENTALS
from rentalscope.sources.versioned import VersionedTable, keep_latest_by
from rentalscope.streaming.feed import Feed, foreach_batch_writer

_SCHEMA = f"day date, {d.GENRE} string, rentals bigint, revenue double"


@dataclass(frozen=True)
class DailyRevenueStream:
    """Upserts each micro-batch's updated totals into a table in ``output``.

    Daily totals are never finalized, so a late-arriving rental always updates its own day. The
    aggregation state grows with the number of days and genres, not the number of rentals.
    """

    spark: SparkSession
    output: str

    @property
    def table(self) -> VersionedTable:
        """The versioned table of daily totals."""
        path = f"{self.output}/daily_revenue"
        return VersionedTable(self.spark, path, keep_latest_by("day", d.GENRE), _SCHEMA)

    def start(self, source: Feed) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        rentals = clean_typed(source.read(self.spark, RENTALS))
        revenue_df = rentals.select(d.RENTAL_ID, d.RENTED_AT, d.GENRE, d.REVENUE)
        totals_df = compute_daily_revenue(
            source.once_each(revenue_df, d.RENTAL_ID), d.GENRE
        )
        return source.start(
            self.spark, foreach_batch_writer(totals_df, self._upsert), self.output
        )

    def read(self) -> DataFrame:
        """Return the current daily totals."""
        return self.table.read()

    def _upsert(self, totals_df: DataFrame, batch_id: int) -> None:
        self.table.commit(batch_id, totals_df)
