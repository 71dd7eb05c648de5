"""Many-to-one lookup joins that handle data skew by salting hot keys."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rentalscope.domain import RENTAL_ID
from rentalscope.runtime import checkpoint_with_metrics, get_shuffle_partitions

# Hot keys are salted into slices of at most this fraction of an average shuffle partition.
_SLICE_FRACTION = 1 / 16
# Keys with fewer rows than this are never worth salting.
_MIN_SLICE_SIZE = 256
# Maximum hash table size per task for a shuffle hash join.
_HASHED_BYTES = 32 * 1024 * 1024

_DEMAND = "_demand"
_HASH = "_key_hash"
_SLICES = "_slices"
_SLICE = "_slice"


class Lookup:
    """A checkpointed lookup table with one row per key and statistics for choosing a join strategy.

    A table within the session's broadcast threshold is broadcast. A larger one uses a shuffle
    join, salting hot keys across several tasks and replicating only their lookup rows. Adaptive
    query execution (AQE) alone is not enough: it skips skew join optimization whenever a
    downstream step depends on the join's partitioning.

    ``value_cols`` are the columns to attach, and ``weight`` is the column holding the expected
    number of input rows per key. Null keys never match. The table is stored in
    ``checkpoint_location`` if one is given.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        value_cols: Sequence[str],
        weight: str,
        checkpoint_location: str | None = None,
    ) -> None:
        self._keys = list(keys)
        self._columns = [*keys, *value_cols]
        self._weight = F.col(weight)
        self._table, metrics = checkpoint_with_metrics(
            table.select(*dict.fromkeys([*self._columns, weight])),
            checkpoint_location,
            size=F.sum(_estimate_row_bytes(table.select(self._columns).schema)),
            total=F.sum(weight),
            heaviest=F.max(weight),
        )
        self._size_in_bytes = metrics["size"] or 0
        self._total_weight = metrics["total"] or 0
        self._heaviest = metrics["heaviest"] or 0

    @classmethod
    def as_asked_for(
        cls,
        df: DataFrame,
        table: DataFrame,
        key: str,
        checkpoint_location: str | None = None,
    ) -> "Lookup":
        """Build a lookup from ``table`` for the keys in ``df``, weighted by their frequency.

        Keys missing from ``table``, including null, are still weighted and get null values.
        """
        key_counts_df = df.groupBy(key).agg(F.count("*").alias(_DEMAND))
        value_cols = [name for name in table.columns if name != key]
        return cls(
            key_counts_df.join(table, key, "left"),
            [key],
            value_cols,
            _DEMAND,
            checkpoint_location,
        )

    def attach(self, df: DataFrame, spread_by: str = RENTAL_ID) -> DataFrame:
        """Left join the lookup values onto ``df``; unmatched keys get nulls.

        ``spread_by`` names a column that varies among rows with the same key. The salt is derived
        from its hash rather than at random, so a retried task partitions rows identically.
        """
        spark = df.sparkSession
        lookup_df = self._table.select(self._columns)
        if self._size_in_bytes <= get_broadcast_threshold(spark):
            return df.join(F.broadcast(lookup_df), self._keys, "left")

        num_partitions = get_shuffle_partitions(spark)
        # A shuffle hash join avoids sorting, but only a sort-merge join can spill to disk.
        strategy = (
            "shuffle_hash"
            if self._size_in_bytes / num_partitions <= _HASHED_BYTES
            else "merge"
        )
        rows_per_slice = max(
            math.ceil(self._total_weight / num_partitions * _SLICE_FRACTION),
            _MIN_SLICE_SIZE,
        )
        if self._heaviest <= rows_per_slice:
            return df.join(lookup_df.hint(strategy), self._keys, "left")

        # There are fewer than num_partitions / _SLICE_FRACTION hot keys, at 16 bytes each. Both
        # sides look up their slice count by key hash, so a hash collision cannot drop a match.
        key_hash = F.xxhash64(*self._keys).alias(_HASH)
        hot_keys_df = F.broadcast(
            self._table.filter(self._weight > rows_per_slice)
            .groupBy(key_hash)
            .agg(F.ceil(F.max(self._weight) / rows_per_slice).alias(_SLICES))
        )
        num_slices = F.coalesce(F.col(_SLICES), F.lit(1))

        def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            joined_df = input_df.select("*", key_hash).join(hot_keys_df, _HASH, "left")
            return joined_df.withColumn(_SLICE, salt).drop(_HASH, _SLICES)

        salted_df = with_salt(df, F.pmod(F.xxhash64(spread_by), num_slices))
        replicated_df = with_salt(
            lookup_df, F.explode(F.sequence(F.lit(0), num_slices - 1))
        )
        return salted_df.join(
            replicated_df.hint(strategy), [*self._keys, _SLICE], "left"
        ).drop(_SLICE)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate the size in bytes of one row in a broadcast hash table."""
    size = F.lit(16 + 8 * len(schema)).cast("bigint")
    for field in schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size
