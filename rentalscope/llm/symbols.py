"""Represent a batch of texts as one flat array of symbols (bytes or words)."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentalscope.llm.arrays import to_binary_array, hash_spans, lengths_to_offsets
from rentalscope.llm.corpus import WHITE_SPACE

# Lookup tables that mark which byte values can be part of a word.
_NON_WHITESPACE_TABLE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(byte >= 128 or chr(byte).isalnum() for byte in range(256))

_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\p{L}\p{N}\p{M}]"
# Matches a letter and its combining marks in scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]\p{M}*"
)
# All of those letters have a UTF-8 lead byte of at least this value.
_THREE_BYTE_LEAD = 0xE0


class PackedTexts:
    """Concatenated non-null texts. Text i has the symbols ``offsets[i]:offsets[i + 1]``."""

    width = 1

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = self.byte_offsets = offsets - offsets[0]

    @property
    def codes(self) -> np.ndarray:
        """One ``width``-byte integer code per symbol, stable across batches."""
        return self.data

    @property
    def lengths(self) -> np.ndarray:
        """The number of symbols in each text."""
        return np.diff(self.offsets)

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty symbol spans to start and end byte offsets in ``data``."""
        return starts, ends

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Extract the text of each symbol span."""
        byte_starts, byte_ends = (
            bounds.tolist() for bounds in self.byte_spans(starts, ends)
        )
        return [
            self.data[start:end].tobytes()
            for start, end in zip(byte_starts, byte_ends, strict=True)
        ]


class Words(PackedTexts):
    """Packed texts whose symbols are words, split on whitespace by default."""

    width = 8

    def __init__(
        self, texts: pa.Array, word_byte_table: bytes = _NON_WHITESPACE_TABLE
    ) -> None:
        super().__init__(texts)
        self._inside = np.frombuffer(
            self.data.tobytes().translate(word_byte_table), bool
        )
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[1:] & self._inside[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.sizes = (
            np.flatnonzero(self._inside & ~continues_word[1:]) + 1 - self.starts
        )
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into search terms: lowercased runs of letters and digits.

        In scripts written without spaces, each character is a separate term.
        """
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION_PATTERN, " "
        )
        if PackedTexts(normalized).data.max(initial=0) >= _THREE_BYTE_LEAD:
            normalized = pc.replace_substring_regex(
                normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 "
            )
        return cls(normalized, _ALPHANUMERIC_TABLE)

    @cached_property
    def codes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.sizes)

    def byte_spans(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self.starts[starts], self.starts[ends - 1] + self.sizes[ends - 1]

    def exact_ids(self) -> np.ndarray:
        """Dictionary-encode the words as collision-free ids, valid only within this batch."""
        words = to_binary_array(self.data[self._inside], lengths_to_offsets(self.sizes))
        return words.dictionary_encode().indices.to_numpy()
