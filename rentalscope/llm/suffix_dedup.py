"""Deduplicate byte strings using the longest common prefixes (LCP) of sorted suffixes.

Each block of the corpus is Burrows-Wheeler transformed. Breadth-first backward extension of suffix
intervals yields the LCP values of adjacent suffixes in increasing order
(Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the minimum match length, so
adjacent suffixes with no LCP value by then share a prefix of at least that length.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalscope.llm import arrays
from rentalscope.llm.corpus import TEXT
from rentalscope.llm.repeats import (
    RepeatSearch,
    kept_bytes,
    mark_repeats,
    full_window_mask,
)
from rentalscope.llm.symbols import PackedTexts


def drop_repeated_bytes(
    documents: DataFrame, min_length: int = 50, block_bytes: int = 512 << 10
) -> DataFrame:
    """Remove every ``min_length``-byte substring that also occurs in a document with a smaller id.

    Input texts are compared as raw UTF-8. Matches never cross document boundaries, and repeats
    within a single document are kept. Every document is returned, with ``removed_spans`` (maximal
    byte ranges, end exclusive), ``kept_bytes``, and those bytes decoded as ``text``, where partial
    characters become U+FFFD. Null text becomes empty. ``block_bytes`` controls task memory, about
    100 times its value, and does not affect the result.

    Missing and duplicate ids are handled by ``ensure_unique_ids``. Other columns pass through
    unless an output column overwrites them. Long texts are split across blocks, and an empty input
    returns no rows.
    """
    config = RepeatSearch(
        PackedTexts, min_length, _find_cross_document_repeats, False, block_bytes
    )
    deduplicated = mark_repeats(documents, config).withColumn(
        "kept_bytes", kept_bytes()
    )
    return deduplicated.withColumn(
        TEXT, F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def sort_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all rotations, sorted by at least their first ``depth`` bytes."""
    ranks = data.astype(np.int64)
    rank_bits = 8
    prefix_length = 1
    while True:
        keys = ranks.copy()
        ranks_per_key = 63 // rank_bits
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * prefix_length)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return np.argsort(keys)
        ranks, _ = arrays.dense_ranks(keys)
        rank_bits = max(int(ranks.max()).bit_length(), 8)


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``limit``.

    Rows with a common prefix form an interval, and prepending a byte maps it to the interval of the
    longer prefix. If no shorter prefix's interval ended at the same boundary, the rows on either
    side share all but the last byte of that prefix. Only those intervals are extended further.
    """
    size = len(bwt)
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0

    starts, widths = np.array([0]), np.array([size])
    for length in range(limit):
        rows = arrays.concat_ranges(starts, widths)
        prev_bytes = bwt[rows]
        order = np.argsort(prev_bytes, kind="stable")
        run_starts, widths = arrays.runs(
            prev_bytes[order], arrays.parent_indices(widths)[order]
        )
        starts = lf_mapping[rows[order[run_starts]]]
        new_intervals = np.flatnonzero(lcp[starts + widths] == limit)
        starts = starts[new_intervals]
        widths = widths[new_intervals]
        lcp[starts + widths] = length
    return lcp[:size]


def _find_cross_document_repeats(
    pieces: PackedTexts, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    order = sort_rotations(pieces.data, length)
    group_starts = np.flatnonzero(
        compute_lcp_array(pieces.data[order - 1], length) < length
    )

    # Windows that cross a segment boundary belong to no document and get a sentinel rank.
    doc_ranks = arrays.dense_ranks(doc_ids)[0].astype(np.int32)
    window_ranks = np.where(
        full_window_mask(pieces, length),
        np.repeat(doc_ranks, pieces.lengths),
        len(doc_ranks),
    )
    window_ranks = window_ranks[order]
    min_ranks = np.repeat(
        np.minimum.reduceat(window_ranks, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    is_repeat = np.zeros(len(order), bool)
    is_repeat[order[window_ranks > min_ranks]] = True
    return is_repeat
