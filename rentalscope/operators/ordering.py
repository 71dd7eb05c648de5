"""Running totals, row numbers and exact quantiles without shuffling a group to one partition."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalscope.runtime import checkpoint

WEIGHT_BEFORE = "weight_before"
WEIGHT_TOTAL = "weight_total"

_RANGE_ID = "_range"


def with_running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive running total of ``weight`` within each group, and the group total.

    The new columns are ``WEIGHT_BEFORE`` and ``WEIGHT_TOTAL``. Rows must be unique on
    ``group_cols`` and ``order_by``, which pre-aggregating by value ensures, and group keys must not
    be null.

    Rows are range-partitioned into similar sizes regardless of group skew. Each partition is summed
    independently and then offset by the group's total in the preceding partitions. The checkpoint
    fixes the sampled range boundaries, which must be the same for both steps.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            _RANGE_ID, F.spark_partition_id()
        )
    )
    with_local_sums = partial(
        _with_window_sums,
        [_RANGE_ID, *group_cols],
        order_by,
        weight,
        WEIGHT_BEFORE,
        WEIGHT_TOTAL,
    )
    num_partitions = partitioned_df.rdd.getNumPartitions()
    if num_partitions <= 1:
        return with_local_sums(partitioned_df).drop(_RANGE_ID)

    # By default, the window would hash-partition the range ids and give some tasks several ranges.
    local_sums_df = with_local_sums(
        partitioned_df.repartitionById(num_partitions, _RANGE_ID)
    )
    # Only a range's first and last groups can span ranges, so each has at most two offset rows.
    subtotals_df = partitioned_df.groupBy(_RANGE_ID, *group_cols).agg(
        F.sum(weight).alias("_piece")
    )
    offsets_df = (
        _with_window_sums(
            group_cols, [_RANGE_ID], F.col("_piece"), "_earlier", "_whole", subtotals_df
        )
        .filter((F.col("_earlier") != 0) | (F.col("_whole") != F.col("_piece")))
        .drop("_piece")
    )
    return local_sums_df.join(
        F.broadcast(offsets_df), [_RANGE_ID, *group_cols], "left"
    ).select(
        *df.columns,
        (F.col(WEIGHT_BEFORE) + F.coalesce("_earlier", F.lit(0))).alias(WEIGHT_BEFORE),
        F.coalesce("_whole", WEIGHT_TOTAL).alias(WEIGHT_TOTAL),
    )


def _with_window_sums(
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    before: str,
    total: str,
    df: DataFrame,
) -> DataFrame:
    """Add the exclusive running sum of ``weight`` as ``before`` and its window sum as ``total``."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            before: F.sum(weight).over(running_window) - weight,
            total: F.sum(weight).over(full_window),
        }
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    start: int = 1,
) -> DataFrame:
    """Add consecutive row numbers from ``start``. ``order_by`` must uniquely identify each row."""
    numbered_df = with_running_total(df, order_by, F.lit(1))
    return numbered_df.select(
        *df.columns, (F.col(WEIGHT_BEFORE) + start).alias(output_col)
    )


def compute_exact_quantiles(
    cumulative_df: DataFrame,
    value_col: str,
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group with its size ``n`` and a column for each entry of ``quantiles``.

    ``cumulative_df`` is the result of ``with_running_total`` over value counts. The quantile p of n
    values lies at the zero-based position p(n - 1), interpolated linearly between neighbours.
    """

    def interpolate_quantile(p: float) -> Column:
        position = (F.col(WEIGHT_TOTAL) - 1) * p
        lower = F.max(
            F.when(F.col(WEIGHT_BEFORE) <= F.floor(position), F.col(value_col))
        ).cast("double")
        upper = F.max(
            F.when(F.col(WEIGHT_BEFORE) <= F.ceil(position), F.col(value_col))
        ).cast("double")
        return lower + (upper - lower) * (F.max(position) % 1)

    return cumulative_df.groupBy(*group_cols).agg(
        F.max(WEIGHT_TOTAL).alias("n"),
        *[interpolate_quantile(p).alias(name) for name, p in quantiles.items()],
    )
