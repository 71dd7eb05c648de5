"""Deduplicate word sequences by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus is partitioned into reference blocks, each indexed by a word-level suffix array. A
document is factorized greedily against every block that may contain one of its windows: each factor
is the longest match with earlier text in the corpus. Factors of at least one window are duplicates.
A greedy parse can split a repeated window, so windows that cross factor boundaries are checked too.
"""

import numpy as np
from pyspark.sql import DataFrame

from rentalscope.llm import arrays
from rentalscope.llm.corpus import TEXT
from rentalscope.llm.repeats import RepeatSearch, kept_bytes, mark_repeats
from rentalscope.llm.symbols import Words

# Matches shorter than 2^3 words are left as literals.
_SEED_LEVEL = 3


def drop_repeated_passages(
    documents: DataFrame, window: int = 20, block_words: int = 128 << 10
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Words
    are split on whitespace and compared against the input without normalization. Every document is
    returned, with ``removed_spans`` (byte ranges, end exclusive) and with those spans removed from
    ``text``, preserving its layout. Null text becomes empty. ``block_words`` controls task memory,
    about 300 bytes per word, and does not affect the result.

    Missing and duplicate ids are handled by ``ensure_unique_ids``. Other columns pass through
    unless an output column overwrites them. Long texts are split across blocks, and an empty input
    returns no rows.
    """
    config = RepeatSearch(Words, window, _find_repeated_windows, True, block_words)
    return mark_repeats(documents, config).withColumn(TEXT, kept_bytes().cast("string"))


class ReferenceBlock:
    """A suffix array for matching earlier text. The word ids must end with a unique sentinel."""

    def __init__(self, words: np.ndarray) -> None:
        # Prefix doubling: _names[k] is equal at two positions iff their next 2^k words are equal.
        ranks, order = arrays.dense_ranks(words)
        self._names = [ranks]
        while ranks[order[-1]] < len(words) - 1:
            next_ranks = np.roll(ranks, -(1 << len(self._names) - 1))
            ranks, order = arrays.dense_ranks(ranks * len(words) + next_ranks)
            self._names.append(ranks)

        # Sparse table: _earliest[k] is the minimum position among 2^k consecutive sorted suffixes.
        # Both ends have a -1 sentinel.
        self._earliest = [np.concatenate([[-1], order, [-1]]).astype(np.int32)]
        for level in range(len(words).bit_length() - 1):
            range_min = self._earliest[-1]
            self._earliest.append(
                np.minimum(range_min[: -(1 << level)], range_min[1 << level :])
            )

    def has_match(self, level: int) -> np.ndarray:
        """Return whether the 2^``level`` words starting at each position also occur earlier."""
        ranks = self._names[min(level, len(self._names) - 1)]
        positions = np.arange(len(ranks))
        first_occurrence = np.full(len(ranks), len(ranks))
        np.minimum.at(first_occurrence, ranks, positions)
        return first_occurrence[ranks] < positions

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length in words of the longest previous factor at each position.

        The best source is the nearest earlier-starting suffix on either side in the suffix array.
        """
        left = self._names[-1][positions]
        right = left + 2
        for level, range_min in reversed(list(enumerate(self._earliest))):
            span = 1 << level
            left -= span * (range_min.take(left - span + 1, mode="clip") > positions)
            right += span * (range_min.take(right, mode="clip") > positions)
        sources = self._earliest[0][np.stack([left, right])]
        lengths = np.zeros(sources.shape, np.int64)
        for level, ranks in reversed(list(enumerate(self._names))):
            is_match = (ranks[sources + lengths] == ranks[positions + lengths]) & (
                sources >= 0
            )
            lengths += is_match << level
        return lengths.max(axis=0)

    def factorize(
        self, starts: np.ndarray, ends: np.ndarray, seed_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Greedily factorize many ranges at once and return the factors' starts and lengths.

        Positions not set in ``seed_mask`` are treated as literals.
        """
        seeds = np.append(np.flatnonzero(seed_mask), len(seed_mask))
        factors = []
        while len(starts):
            starts = seeds[np.searchsorted(seeds, starts)]
            starts, ends = starts[starts < ends], ends[starts < ends]
            factors.append((starts, self.longest_match(starts)))
            starts = starts + factors[-1][1]
        return tuple(np.concatenate(column) for column in zip(*factors, strict=True))


def _find_repeated_windows(pieces: Words, _: np.ndarray, window: int) -> np.ndarray:
    segment_idx = np.arange(len(pieces.lengths))
    # A unique separator after each segment prevents matches from crossing segment boundaries.
    block = ReferenceBlock(
        np.insert(pieces.exact_ids(), pieces.offsets[1:], -1 - segment_idx)
    )
    separators = pieces.offsets[1:] + segment_idx
    seed_mask = block.has_match(min(_SEED_LEVEL, window.bit_length() - 1))
    starts, lengths = block.factorize(
        pieces.offsets[:-1] + segment_idx, separators, seed_mask
    )

    is_repeat = np.zeros(len(seed_mask), bool)
    window_counts = np.maximum(lengths - window + 1, 0)
    is_repeat[arrays.concat_ranges(starts, window_counts)] = True
    boundary_windows = arrays.concat_ranges(
        starts + window_counts, lengths - window_counts
    )
    boundary_windows = boundary_windows[seed_mask[boundary_windows]]
    is_repeat[boundary_windows] = block.longest_match(boundary_windows) >= window
    return np.delete(is_repeat, separators)
