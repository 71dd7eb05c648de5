"""Landing: load the flat, nested and raw exports into one clean table, partitioned by source."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rentalscope.domain import CLEAN_COLUMNS
from rentalscope.operators import cleaning
from rentalscope.runtime import run_concurrently, materialize
from rentalscope.sources import tables
from rentalscope.sources.datasets import CLEAN_SCHEMA
from rentalscope.sources.sinks import replace_partition

SOURCE = "source"

_CLEANERS = {
    tables.RENTALS: cleaning.clean_typed,
    tables.NESTED_RENTALS: cleaning.clean_nested,
    tables.RENTAL_DOCS: cleaning.unify_documents,
}
EXPORTS = {table.name: table for table in _CLEANERS}


def read_clean_export(spark: SparkSession, export: str, location: str) -> DataFrame:
    """Read an export's rentals into the clean schema. ``export`` is a key of ``EXPORTS``."""
    table = EXPORTS[export]
    return _CLEANERS[table](table.read(spark, location))


def read_history(spark: SparkSession, export: str, location: str) -> DataFrame:
    """Like ``read_clean_export``, but materialize JSON exports so repeated passes parse once."""
    rentals = read_clean_export(spark, export, location)
    return materialize(rentals) if EXPORTS[export].payload else rentals


def load_exports(
    spark: SparkSession, locations: Mapping[str, str], output: str
) -> DataFrame:
    """Overwrite the partition of each export in ``locations`` and return the full table.

    Other partitions are left unchanged, and rentals are never merged across sources.
    """

    def load_export(export: str, location: str) -> None:
        replace_partition(
            read_clean_export(spark, export, location), output, SOURCE, export
        )

    run_concurrently(
        spark, *[partial(load_export, *entry) for entry in locations.items()]
    )
    landing_df = spark.read.schema(f"{CLEAN_SCHEMA}, {SOURCE} string").parquet(output)
    return landing_df.select(SOURCE, *CLEAN_COLUMNS)
