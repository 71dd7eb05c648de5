"""Exact-size random samples and splits that avoid sorting or shuffling the rows.

Each id gets a seeded 64-bit hash, which is collision-free for 64-bit ids. The k lowest hashes
form a uniform sample of size k, so finding the k-th hash reduces sampling and splitting to one
comparison per row. The result depends only on the ids and the seed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope.domain import RENTAL_ID, SAMPLE_SIZE, SEED

SUBSET = "subset"
FIT = "fit"
VALIDATION = "validation"
TEST = "test"

TEST_PERCENT = 20
VALIDATION_PERCENT = 10

# Each pass narrows the search to one of 2^13 buckets, so a trillion ids take four passes.
_BITS_PER_PASS = 13


class SplitSizes(NamedTuple):
    """Row counts of the fit, validation and test subsets."""

    fit: int
    validation: int
    test: int

    @classmethod
    def of(cls, row_count: int) -> "SplitSizes":
        """Size the test set from all rows and the validation set from the rest, rounding up."""
        test = -(-row_count * TEST_PERCENT // 100)
        validation = -(-(row_count - test) * VALIDATION_PERCENT // 100)
        return cls(row_count - test - validation, validation, test)

    @property
    def train(self) -> int:
        """The number of rows used in training, for weight updates or early stopping."""
        return self.fit + self.validation


@dataclass(frozen=True)
class Split:
    """A split of a set of ids: the subset sizes and an expression assigning rows to subsets."""

    sizes: SplitSizes
    subset: Column


def plan_split(df: DataFrame, seed: int = SEED, key: str = RENTAL_ID) -> Split:
    """Split the unique ids in ``key`` into fit, validation and test sets, unstratified."""
    hash_col = _sampling_hash(key, seed, "split")

    def get_cutoff_ranks(row_count: int) -> tuple[int, int]:
        sizes = SplitSizes.of(row_count)
        return sizes.test, sizes.test + sizes.validation

    row_count, (is_test, is_held_out) = _build_lowest_hash_filters(
        df, hash_col, get_cutoff_ranks
    )
    subset = F.when(is_test, TEST).when(is_held_out, VALIDATION).otherwise(FIT)
    return Split(SplitSizes.of(row_count), subset.alias(SUBSET))


def build_sample_filter(
    df: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED, key: str = RENTAL_ID
) -> Column:
    """Build a filter matching exactly ``size`` of the unique ids in ``key``, or all if fewer."""
    _, (is_sampled,) = _build_lowest_hash_filters(
        df, _sampling_hash(key, seed, "sample"), lambda n: [min(size, n)]
    )
    return is_sampled


def sample_exact(
    df: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED, key: str = RENTAL_ID
) -> DataFrame:
    """Return a deterministic uniform sample without replacement."""
    return df.filter(build_sample_filter(df, size, seed, key))


def _sampling_hash(key: str, seed: int, salt: str) -> Column:
    # The salt keeps the sample independent of the split when both use the same seed.
    return F.xxhash64(F.lit(f"{salt}:{seed}"), F.col(key).cast("bigint"))


def _build_lowest_hash_filters(
    df: DataFrame, hash_col: Column, get_ranks: Callable[[int], Sequence[int]]
) -> tuple[int, list[Column]]:
    """Return the row count and a filter for the k lowest hashes per k in ``get_ranks(count)``."""
    shift = 64 - _BITS_PER_PASS
    buckets, counts = _count_hash_buckets(df, hash_col, shift)
    row_count = int(counts.sum())
    return row_count, [
        _radix_select_filter(df, hash_col, k, shift, buckets, counts)
        for k in get_ranks(row_count)
    ]


def _radix_select_filter(
    df: DataFrame,
    hash_col: Column,
    rank: int,
    shift: int,
    buckets: np.ndarray,
    counts: np.ndarray,
) -> Column:
    """Build a filter for the ``rank`` lowest hashes using radix selection.

    The bucket containing ``rank`` is subdivided until ``rank`` falls on a bucket boundary.
    """
    if rank <= 0:
        return F.lit(False)
    while True:
        cumulative_counts = np.cumsum(counts)
        index = int(np.searchsorted(cumulative_counts, rank))
        prefix = F.shiftright(hash_col, shift)
        bucket = int(buckets[index])
        if cumulative_counts[index] == rank or shift == 0:
            return prefix <= bucket
        rank -= int(cumulative_counts[index] - counts[index])
        shift = (
            0
            if counts[index] <= 2**_BITS_PER_PASS
            else max(shift - _BITS_PER_PASS, 0)
        )
        buckets, counts = _count_hash_buckets(
            df.filter(prefix == bucket), hash_col, shift
        )


def _count_hash_buckets(
    df: DataFrame, hash_col: Column, shift: int
) -> tuple[np.ndarray, np.ndarray]:
    bucket_counts = df.groupBy(F.shiftright(hash_col, shift).alias("bucket")).count()
    table = bucket_counts.toArrow().sort_by("bucket")
    return table["bucket"].to_numpy(), table["count"].to_numpy()
