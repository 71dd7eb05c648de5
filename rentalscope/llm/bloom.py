"""A size-bounded Bloom filter of 64-bit hashes, built with Spark."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bit offsets of the hash fields that select three bits and the 64-bit word they are all set in.
_BIT_PLACES, _WORD_PLACE = (0, 6, 12), 18
_FEWEST_WORDS, _MOST_WORDS = 1 << 16, 1 << 22


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """Blocked Bloom filter capped at 32 MB. False positives rise beyond about 10 million hashes."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, expected_count: int) -> "BloomFilter":
        """Build a filter from the hashes in ``column``, sized for ``expected_count`` entries."""
        words = np.zeros(
            min(max(expected_count // 2, _FEWEST_WORDS), _MOST_WORDS), np.int64
        )
        one = F.lit(1).cast("bigint")
        first_bit, second_bit, third_bit = (
            F.call_function(
                "shiftleft", one, F.shiftright(column, shift).bitwiseAND(63).cast("int")
            )
            for shift in _BIT_PLACES
        )
        by_word = df.groupBy(F.shiftrightunsigned(column, _WORD_PLACE) % len(words))
        nonzero_words = by_word.agg(
            F.bit_or(first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit))
        ).toArrow()
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        return cls(words.view(np.uint64))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``hashes`` that may be present (no false negatives)."""
        words = self.words[(hashes >> _WORD_PLACE).view(np.int64) % len(self.words)]
        candidates = np.flatnonzero(words)
        for shift in _BIT_PLACES:
            candidates = candidates[
                (words[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
            ]
        return candidates
