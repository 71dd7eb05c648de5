"""Partition a corpus so that identical windows are co-located, then find and remove repeats.

A suffix index only finds repeats within the text it indexes, and a corpus does not fit in one task.
The corpus is therefore partitioned into bounded-size blocks that co-locate identical windows:

1. Each window has an anchor, a substring determined only by the window's content (a mod-minimizer;
   Groot Koerkamp and Pibiri, 2024). Adjacent windows usually share an anchor.
2. Document chunks shuffle eight bytes per distinct anchor. If an anchor occurs only once, its
   windows are unique. Every other anchor gets the label of one of the regions that contain it.
3. Consecutive windows with the same label are shuffled as one segment to that label's block. A
   ``RepeatFinder`` then indexes the actual text, so hash collisions cost time but not accuracy.
4. A skewed label that exceeds the block size is salted across several blocks. The first occurrences
   in each are reprocessed, with each window as its own anchor, until all copies have been compared.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rentalscope.llm import arrays
from rentalscope.llm.corpus import (
    DOC_ID,
    TEXT,
    arrow_schema,
    ensure_unique_ids,
    staged,
    text_or_empty,
    left_join_results,
)
from rentalscope.llm.symbols import PackedTexts
from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import scratch_space, get_shuffle_partitions

REMOVED_SPANS = "removed_spans"

# Takes a block's segments in corpus order, their document ids and the window length. Returns a
# per-symbol mask of whether the window starting there is a repeat; partial windows are ignored.
RepeatFinder = Callable[[PackedTexts, np.ndarray, int], np.ndarray]

# Bytes per chunk per unit of anchor spacing, which yields up to about a million anchors per chunk.
_CHUNK_BYTES = 512 << 10
# Anchors are selected by comparing hashes of _NGRAM_BYTES bytes, in batches of _STEP windows.
_NGRAM_BYTES = 7
_STEP = 60_000
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

_ANCHOR_SCHEMA = "chunk int, bucket int, anchors array<bigint>"
_SEGMENT_SCHEMA = (
    f"label bigint, {DOC_ID} bigint, start bigint, size bigint, {TEXT} binary"
)
_RANGE_RESULT_SCHEMA = f"{DOC_ID} bigint, start bigint, end bigint, {TEXT} binary"


@dataclass(frozen=True)
class RepeatSearch:
    """Settings for finding repeats of ``window`` symbols in blocks of about ``block_size``."""

    symbols: type[PackedTexts]
    window: int
    finder: RepeatFinder
    within_documents: bool
    block_size: int

    def __post_init__(self) -> None:
        if not 1 <= self.window <= self.block_size // 8:
            raise ValueError(
                "A window needs at least one symbol and at most an eighth of a block."
            )


def mark_repeats(documents: DataFrame, config: RepeatSearch) -> DataFrame:
    """Add a ``removed_spans`` column with the maximal byte ranges covered by repeats."""
    documents = ensure_unique_ids(documents)
    passages = documents.select(
        DOC_ID,
        F.lit(0).cast("bigint").alias("start"),
        text_or_empty().cast("binary").alias(TEXT),
    )
    ngrams_per_window = (
        config.window - math.ceil(_NGRAM_BYTES / config.symbols.width) + 1
    )
    spacing = min(max(ngrams_per_window // 2, 1), 32)
    span_dfs = []
    with scratch_space(documents.sparkSession) as scratch_dir:
        for iteration in count():
            with scratch_space(documents.sparkSession) as iteration_dir:
                segments = staged(_pieces(config, passages, spacing), iteration_dir)
                ranges = staged(
                    _classify_ranges(config, segments, iteration), scratch_dir
                )
            span_dfs.append(ranges.filter(F.col(TEXT).isNull()).drop(TEXT))
            passages, spacing = ranges.filter(F.col(TEXT).isNotNull()).drop("end"), 1
            if not passages.count():
                break
        spans = staged(_merge_spans(reduce(DataFrame.union, span_dfs)))
    empty_spans = F.array().cast(spans.schema[REMOVED_SPANS].dataType)
    return left_join_results(documents, spans).withColumn(
        REMOVED_SPANS, F.coalesce(REMOVED_SPANS, empty_spans)
    )


def _pieces(config: RepeatSearch, passages: DataFrame, spacing: int) -> DataFrame:
    """Return the labelled segments of ``passages`` whose anchors occur more than once."""
    total_bytes = passages.agg(F.sum(F.octet_length(TEXT))).first()[0] or 0
    spark = passages.sparkSession
    num_chunks = max(
        math.ceil(total_bytes / (_CHUNK_BYTES * spacing)),
        spark.sparkContext.defaultParallelism,
    )
    labeler = _AnchorLabeler(
        config,
        spacing,
        num_chunks,
        arrow_schema(_ANCHOR_SCHEMA),
        arrow_schema(_SEGMENT_SCHEMA),
    )

    def partition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartitionById(
            min(num_chunks, get_shuffle_partitions(spark)), key
        ).groupBy(key)

    chunked = passages.withColumn(
        "chunk", F.pmod(F.xxhash64(DOC_ID), F.lit(num_chunks)).cast("int")
    )
    anchors = partition_and_group(chunked, "chunk").applyInArrow(
        lambda rows: labeler.offer(rows), _ANCHOR_SCHEMA
    )
    labels = partition_and_group(anchors, "bucket").applyInArrow(
        lambda rows: labeler.label(rows), _ANCHOR_SCHEMA
    )
    cogrouped = partition_and_group(chunked, "chunk").cogroup(
        partition_and_group(labels, "chunk")
    )
    return cogrouped.applyInArrow(
        lambda rows, shared_anchors: labeler.cut(rows, shared_anchors), _SEGMENT_SCHEMA
    )


def _classify_ranges(
    config: RepeatSearch, segments: DataFrame, iteration: int
) -> DataFrame:
    """Return byte ranges, with null text for repeats and with text for those to reprocess."""
    num_blocks = math.ceil(
        (segments.agg(F.sum("size")).first()[0] or 1) / config.block_size
    )
    label_stats = segments.groupBy("label").agg(
        F.ceil(F.sum("size") / config.block_size).alias("slices"),
        F.count("*").alias("pieces"),
    )
    skewed_labels = Lookup(
        label_stats.filter("slices > 1"), ["label"], ["slices"], weight="pieces"
    )
    salt = F.pmod(F.xxhash64(F.lit(iteration), DOC_ID, "start"), "slices")
    is_skewed = F.col("slices").isNotNull()
    salted_key = F.xxhash64("label", salt)
    assigned = skewed_labels.attach(segments, DOC_ID).select(
        # Each slice of a skewed label fills its own block. All other labels share blocks.
        F.when(is_skewed, salted_key)
        .otherwise(F.pmod(salted_key, F.lit(num_blocks)))
        .alias("block"),
        is_skewed.alias("provisional"),
        DOC_ID,
        "start",
        TEXT,
    )
    schema = arrow_schema(_RANGE_RESULT_SCHEMA)
    # Set the partition count explicitly, or Spark would coalesce these small but costly partitions.
    by_block = assigned.repartition(
        get_shuffle_partitions(segments.sparkSession), "block"
    ).groupBy("block")
    return by_block.applyInArrow(
        lambda block: _classify_block(config, block, schema), _RANGE_RESULT_SCHEMA
    )


def _classify_block(
    config: RepeatSearch, block: pa.Table, schema: pa.Schema
) -> pa.Table:
    segments = _Passages.of(
        block.sort_by([(DOC_ID, "ascending"), ("start", "ascending")]), config
    )
    is_full_window = full_window_mask(segments.symbols, config.window)
    is_repeat = (
        config.finder(segments.symbols, segments.doc_ids, config.window)
        & is_full_window
    )
    is_provisional = np.repeat(
        segments.rows["provisional"].to_numpy(), segments.symbols.lengths
    )
    tables = []
    for mask, reprocess in (
        (is_repeat, False),
        (is_provisional & is_full_window & ~is_repeat, True),
    ):
        # Insert False after each segment so that runs cannot cross segment boundaries.
        padded_mask = np.insert(mask, segments.symbols.offsets[1:], False)
        starts, ends = arrays.find_true_runs(padded_mask)
        padded_offsets = segments.symbols.offsets + np.arange(
            len(segments.symbols.offsets)
        )
        segment_idx = np.searchsorted(padded_offsets, starts, "right") - 1
        starts = starts - segment_idx
        ends = ends - segment_idx + config.window - 1
        texts = (
            segments.symbols.cut(starts, ends)
            if reprocess
            else [None] * len(segment_idx)
        )
        columns = [
            segments.doc_ids[segment_idx],
            *segments.byte_spans(segment_idx, starts, ends),
            texts,
        ]
        tables.append(pa.table(columns, schema=schema))
    return pa.concat_tables(tables)


def full_window_mask(symbols: PackedTexts, window: int) -> np.ndarray:
    """Return a per-symbol mask of whether the window starting there fits within its text."""
    mask = np.ones(symbols.offsets[-1], bool)
    tail_lengths = np.minimum(symbols.lengths, window - 1)
    mask[arrays.concat_ranges(symbols.offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def kept_bytes() -> Column:
    """Return the bytes of a document's text that lie outside its ``removed_spans``."""
    text = text_or_empty().cast("binary")
    spans = F.col(REMOVED_SPANS)

    def remove_spans(data: Column) -> Column:
        gaps = F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], F.octet_length(data)),
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.array_join(gaps, "").cast("binary")

    # Bind the text to a lambda variable so that it is cast once rather than once per span.
    return F.transform(F.array(text), remove_spans)[0]


class _Passages(NamedTuple):
    """Rows that each hold one document passage, with their texts packed as symbols."""

    rows: pa.Table
    doc_ids: np.ndarray
    symbols: PackedTexts

    @classmethod
    def of(cls, rows: pa.Table, config: RepeatSearch) -> "_Passages":
        return cls(
            rows, rows[DOC_ID].to_numpy(), config.symbols(rows[TEXT].combine_chunks())
        )

    def byte_spans(
        self, passage_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> list:
        """Convert symbol spans to byte offsets in the passages' source documents."""
        shift = (
            self.rows["start"].to_numpy()[passage_idx]
            - self.symbols.byte_offsets[passage_idx]
        )
        return [bounds + shift for bounds in self.symbols.byte_spans(starts, ends)]


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor, split at passage region boundaries."""

    starts: np.ndarray
    ends: np.ndarray
    passage: np.ndarray
    region: np.ndarray
    keys: np.ndarray
    recurs: np.ndarray


@dataclass(frozen=True)
class _AnchorLabeler:
    """The executor-side steps of anchor labelling.

    An anchor's key is its bucket plus 32 more bits of its hash. It is shuffled as one packed
    integer: those 32 bits, a 31-bit label, and a flag set if it is known to occur more than once.
    """

    search: RepeatSearch
    spacing: int
    buckets: int
    anchor_schema: pa.Schema
    piece_schema: pa.Schema

    def offer(self, chunk: pa.Table) -> pa.Table:
        """Return a chunk's distinct anchors by bucket, each with its minimum label in the chunk."""
        passages = _Passages.of(chunk, self.search)
        runs = self._runs(passages)
        order = np.argsort(runs.keys)
        keys = runs.keys[order]
        passage_idx = runs.passage[order]
        key_starts, key_counts = arrays.runs(keys)
        if self.search.within_documents:
            is_shared = (key_counts > 1) | runs.recurs[order[key_starts]]
        else:
            doc_ids = passages.doc_ids[passage_idx]
            is_shared = np.minimum.reduceat(doc_ids, key_starts) < np.maximum.reduceat(
                doc_ids, key_starts
            )

        passage_seeds = (
            arrays.mix64(passages.doc_ids.view(np.uint64)).view(np.int64)
            + chunk["start"]
        )
        labels = (
            arrays.mix64(
                (passage_seeds[passage_idx] + runs.region[order]).view(np.uint64)
            )
            >> 33
        )
        anchors = (
            keys[key_starts] << 32
            | np.minimum.reduceat(labels, key_starts) << 1
            | is_shared
        )
        bucket_ids = (keys[key_starts] >> 32).astype(np.int32)
        bucket_starts, bucket_sizes = arrays.runs(bucket_ids)
        anchor_lists = arrays.to_list_array(
            anchors.view(np.int64), arrays.lengths_to_offsets(bucket_sizes)
        )
        chunk_ids = pa.repeat(chunk["chunk"][0], len(bucket_starts))
        return pa.table(
            [chunk_ids, bucket_ids[bucket_starts], anchor_lists],
            schema=self.anchor_schema,
        )

    def label(self, bucket: pa.Table) -> pa.Table:
        """Return a bucket's anchors that occur more than once, with their global minimum label."""
        anchors, sizes = arrays.flatten_list_array(bucket["anchors"].combine_chunks())
        order = np.argsort(anchors)
        key_starts, key_counts = arrays.runs(anchors[order] >> 32)
        min_anchors = anchors[order[key_starts]]
        resolved = np.empty_like(anchors)
        resolved[order] = np.repeat(min_anchors | (key_counts > 1), key_counts)
        shared_idx = np.flatnonzero(resolved & 1)
        offsets = np.searchsorted(shared_idx, arrays.lengths_to_offsets(sizes))
        columns = [
            bucket["chunk"],
            bucket["bucket"],
            arrays.to_list_array(resolved[shared_idx], offsets),
        ]
        return pa.table(columns, schema=self.anchor_schema).filter(np.diff(offsets) > 0)

    def cut(self, chunk: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Extract a chunk's segments, given the labels of its shared anchors."""
        if not len(shared_anchors):
            return self.piece_schema.empty_table()
        shared_anchors = shared_anchors.sort_by("bucket")
        anchors, sizes = arrays.flatten_list_array(
            shared_anchors["anchors"].combine_chunks()
        )
        bucket_ids = np.repeat(
            shared_anchors["bucket"].to_numpy().astype(np.uint64), sizes
        )
        passages = _Passages.of(chunk, self.search)
        runs = self._runs(passages)
        is_shared, anchor_idx = arrays.search_sorted(
            bucket_ids << 32 | anchors.view(np.uint64) >> 32, runs.keys
        )
        labels = np.where(is_shared, anchors[anchor_idx] & 0xFFFFFFFF, -1)

        first_runs, run_counts = arrays.runs(labels, runs.passage, runs.region)
        first_runs, run_counts = (
            first_runs[is_shared[first_runs]],
            run_counts[is_shared[first_runs]],
        )
        starts = runs.starts[first_runs]
        ends = runs.ends[first_runs + run_counts - 1] + self.search.window - 1
        passage_idx = runs.passage[first_runs]
        byte_starts, _ = passages.byte_spans(passage_idx, starts, ends)
        columns = [
            labels[first_runs],
            passages.doc_ids[passage_idx],
            byte_starts,
            ends - starts,
        ]
        return pa.table(
            [*columns, passages.symbols.cut(starts, ends)], schema=self.piece_schema
        )

    def _runs(self, passages: _Passages) -> _AnchorRuns:
        symbols = passages.symbols
        window = self.search.window
        # Even when split into single windows, a region fills at most a quarter of a block. Each
        # iteration therefore shrinks the text of a skewed label, which guarantees termination.
        region_size = self.search.block_size // (4 * window)
        window_counts = np.maximum(symbols.lengths - window + 1, 0)
        region_counts = -(-window_counts // region_size)
        passage_idx = arrays.parent_indices(region_counts)
        region_num = arrays.concat_ranges(0, region_counts)
        region_starts = symbols.offsets[passage_idx] + region_num * region_size
        region_ends = region_starts + np.minimum(
            region_size, window_counts[passage_idx] - region_num * region_size
        )

        run_starts, hashes, recurs = self._anchor_changes(symbols.codes)
        first_runs = np.searchsorted(run_starts, region_starts, "right") - 1
        run_counts = np.searchsorted(run_starts, region_ends) - first_runs
        run_idx = arrays.concat_ranges(first_runs, run_counts)
        region_idx = arrays.parent_indices(run_counts)
        run_ends = np.append(run_starts[1:], symbols.offsets[-1])
        keys = ((hashes >> 32) * np.uint64(self.buckets) & ~_LOW_32_BITS_MASK) | (
            hashes & _LOW_32_BITS_MASK
        )
        return _AnchorRuns(
            np.maximum(run_starts[run_idx], region_starts[region_idx]),
            np.minimum(run_ends[run_idx], region_ends[region_idx]),
            passage_idx[region_idx],
            region_num[region_idx],
            keys[run_idx],
            recurs[run_idx],
        )

    def _anchor_changes(self, codes: np.ndarray) -> list[np.ndarray]:
        """Return each anchor-hash run's start, its hash, and whether the anchor recurs in it."""
        window = self.search.window
        spacing = self.spacing
        width = codes.itemsize
        results = []
        for batch_start in range(0, max(len(codes), 1), _STEP):
            batch_size = min(_STEP, len(codes) - batch_start)
            batch = np.zeros(batch_size + window + 1, codes.dtype)
            batch[: len(codes) - batch_start] = codes[
                batch_start : batch_start + len(batch)
            ]
            uint64_view = arrays.uint64_windows(batch.view(np.uint8))

            # Select each window's leftmost minimum-hash n-gram; the low bits store its position.
            ngram_hashes = (
                uint64_view[::width] << 64 - 8 * _NGRAM_BYTES
            ) * arrays.GOLDEN_GAMMA
            positions = np.arange(len(batch), dtype=np.uint32)
            minimizers = (ngram_hashes >> 48).astype(np.uint32) << 16 | positions
            covered = 1
            while covered < 2 * spacing:
                shift = min(covered, 2 * spacing - covered)
                minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
                covered = covered + shift
            anchor_pos = minimizers[:batch_size] & 0xFFFF
            anchor_pos -= (anchor_pos - positions[:batch_size] >= spacing) * np.uint32(
                spacing
            )

            change_points, _ = arrays.runs(anchor_pos)
            byte_starts = anchor_pos[change_points].astype(np.int64) * width
            hashes = arrays.hash_fixed_length_spans(
                uint64_view, byte_starts, (window - spacing + 1) * width
            )
            run_starts, run_lengths = arrays.runs(hashes)
            results.append(
                (
                    batch_start + change_points[run_starts],
                    hashes[run_starts],
                    run_lengths > 1,
                )
            )
        return [np.concatenate(column) for column in zip(*results, strict=True)]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent spans.

    Spans represent disjoint sets of windows, so sorting them by start also sorts them by end.
    """
    spans_by_doc = spans.groupBy(DOC_ID).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(
        "spans", lambda span, i: has_gap(F.get("spans", i - 1), span)
    )
    last_spans = F.filter("spans", lambda span, i: has_gap(span, F.get("spans", i + 1)))
    merged = F.arrays_zip(
        first_spans["start"].alias("start"), last_spans["end"].alias("end")
    )
    return spans_by_doc.select(DOC_ID, merged.alias(REMOVED_SPANS))
