"""Shared helpers for corpus operators: document ids, staged tables and text batching."""

import math
import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentalscope.runtime import materialize, session_settings, spread

DOC_ID, TEXT = "doc_id", "text"

# Word separators: space and the ASCII range from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Bytes of text per NumPy kernel call, chosen to keep temporary arrays close to the CPU cache size.
_SLICE_BYTES = 1 << 20
_FIRST_DERIVED_ID = 1 << 62
# Id bitmap sizing: bits per id, and the maximum number of 64-bit words.
_BITS_PER_ID, _MOST_WORDS = 32, 1 << 21
# Number of bits in one result of Spark's bitmap_construct_agg.
_PAGE_BITS = 1 << 15

_STAGING = {
    # Size estimates from compressed files are unreliable, so only measured tables are broadcast.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Spark's default batch sizes suit narrow rows. With full texts they use hundreds of megabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # With vectored reads, each reader thread retains a native buffer as large as a text column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(TEXT), F.lit(""))


def ensure_unique_ids(documents: DataFrame) -> DataFrame:
    """Return ``documents`` with exactly one row per id.

    Null ids are replaced with a deterministic content hash at or above 2^62, so those rows sort
    after the others. For duplicate ids, the row with the lexicographically greatest text is kept.
    If all ids are unique and non-null (the usual case), only ids are read and no text is shuffled.
    """
    documents = documents.withColumn(DOC_ID, F.col(DOC_ID).cast("bigint"))
    id_counts = documents.groupBy(DOC_ID).count()
    if not id_counts.where(F.col(DOC_ID).isNull() | (F.col("count") > 1)).count():
        return documents
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    derived_id = F.shiftrightunsigned(row_hash, 2) + _FIRST_DERIVED_ID
    with_ids = documents.withColumn(DOC_ID, F.coalesce(DOC_ID, derived_id))
    selected_row = F.max_by(F.struct("*"), F.struct(text_or_empty(), row_hash))
    return with_ids.groupBy(DOC_ID).agg(selected_row.alias("row")).select("row.*")


def select_texts(documents: DataFrame) -> DataFrame:
    """Select the id and text columns, replacing null texts with the empty string."""
    return documents.select(DOC_ID, text_or_empty().alias(TEXT))


def left_join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``documents`` to a staged results table on the id.

    Most unmatched documents are never shuffled.
    """
    result_cols = [name for name in results.columns if name != DOC_ID]
    candidates, unmatched = split_by_bloom_filter(documents.drop(*result_cols), results)
    joined = candidates.join(results.hint("merge"), DOC_ID, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def inner_join_on_id(documents: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join to a staged table on the id. Most unmatched documents are never shuffled."""
    candidates, _ = split_by_bloom_filter(documents, right)
    return candidates.join(right.hint("merge"), DOC_ID)


def anti_join_on_id(documents: DataFrame, right: DataFrame) -> DataFrame:
    """Return the documents whose id is not in a staged table. Most of them are never shuffled."""
    candidates, unmatched = split_by_bloom_filter(documents, right)
    return unmatched.unionByName(
        candidates.join(right.hint("merge"), DOC_ID, "left_anti")
    )


def split_by_bloom_filter(
    documents: DataFrame, right: DataFrame, key: str = DOC_ID
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose ``key`` may be in ``right`` and those definitely absent.

    The filter is a bitmap of hashed keys, sent to tasks as a single value of at most 16 MB. It
    saturates at hundreds of millions of keys, leaving all the work to the downstream join.
    """
    size = 64 * min(right.count() * _BITS_PER_ID // 64 + 1, _MOST_WORDS)
    bit_index = F.pmod(F.xxhash64(key), F.lit(size)).cast("int")
    word = F.get(
        _build_bitmap(right, bit_index, size).scalar(), F.shiftright(bit_index, 6)
    )
    is_set = F.bit_get(word, bit_index % 64) == 1
    return documents.where(is_set), documents.where(~is_set)


def _build_bitmap(df: DataFrame, bit_index: Column, size: int) -> DataFrame:
    """Build a ``size``-bit bitmap as one array of 64-bit words, setting each row's ``bit_index``."""
    # Page bytes are decoded as big-endian words, so reverse the byte order within each word.
    bit = (bit_index % _PAGE_BITS).bitwiseXOR(56)
    set_bits = df.select(
        F.floor(bit_index / _PAGE_BITS).alias("page"), bit.alias("bit")
    )
    all_pages = df.sparkSession.range(0, math.ceil(size / _PAGE_BITS), numPartitions=1)
    set_bits = set_bits.union(all_pages.select("id", F.lit(None)))
    pages = set_bits.groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bytes"))

    def decode_word(first_byte: Column) -> Column:
        return F.conv(F.hex(F.substring("bytes", first_byte, 8)), 16, -10).cast(
            "bigint"
        )

    words = F.transform(
        F.sequence(F.lit(1), F.lit(_PAGE_BITS // 8), F.lit(8)), decode_word
    )
    sorted_pages = F.sort_array(F.collect_list(F.struct("page", words.alias("words"))))
    return pages.agg(F.flatten(sorted_pages["words"]))


def staged(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage, release its upstream shuffle files and read it back.

    Downstream stages can then recover from executor loss without rereading the corpus.
    """
    with session_settings(df.sparkSession, _STAGING):
        return materialize(df, scratch_dir)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of this package with its class definition, which plain broadcasts omit."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_text_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply ``kernel``, which returns a list of columns, to batches of about 1 MB of text."""
    sanitized = df.withColumn(TEXT, F.make_valid_utf8(text_or_empty()))
    return map_sized_batches(sanitized, kernel, schema, TEXT)


def map_sized_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], list],
    schema: str,
    column: str,
    size: int = _SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to batches with about ``size`` bytes in a string or binary ``column``."""
    output_schema = arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch_by_size(batch, column, size):
                yield pa.record_batch(kernel(chunk), schema=output_schema)

    return spread(df, keys=()).mapInArrow(apply_kernel, schema)


def sum_over_batches(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the small integer arrays of the given ``shape`` that ``kernel`` returns for each batch.

    Each task computes a partial sum and Spark aggregates them, so only the total is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(kernel, batches), np.zeros(shape, np.int64))
        flat_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            [flat_indices, partial_sum.flat[flat_indices]], names=["cell", "total"]
        )

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, total bigint")
    flat_indices, totals = partial_sums.groupBy("cell").sum("total").toArrow().columns
    result = np.zeros(shape, np.int64)
    result.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return result


def split_batch_by_size(
    batch: pa.RecordBatch, column: str = TEXT, size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of about ``size`` bytes of ``column``. Rows are never split."""
    byte_lengths = pc.binary_length(batch[column]).to_numpy()
    chunk_ids = (np.cumsum(byte_lengths, dtype=np.int64) - byte_lengths) // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)], strict=False):
        yield batch.slice(start, end - start)
