"""Partition overwrites that preserve the existing data if the job fails."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def replace_partition(
    df: DataFrame,
    table_path: str,
    column: str,
    value: str,
    file_format: str = "parquet",
    **options,
) -> int:
    """Overwrite partition ``column=value`` of ``table_path`` with ``df`` and return its row count.

    A static overwrite deletes its target before the job starts. Dynamic partition overwrite stages
    the new files and swaps them in on success, so a failed job leaves the existing rows intact.
    """
    observation = Observation()
    output_df = df.observe(observation, F.count("*").alias("rows")).withColumn(
        column, F.lit(value)
    )
    output_df.write.save(
        table_path,
        file_format,
        "overwrite",
        [column],
        partitionOverwriteMode="dynamic",
        **options,
    )
    row_count = observation.get["rows"]
    if not row_count:
        df.limit(0).write.save(
            f"{table_path}/{column}={value}", file_format, "overwrite", **options
        )
    return row_count
