"""Encode texts with both a byte-level BPE tokenizer and a SentencePiece BPE model.

Neither tokenizer has tokens that span a word and the whitespace after it, so encoding a text word
by word gives the same result. Since most words repeat, most of the work reduces to cache lookups.
"""

from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from rentalscope.llm import arrays
from rentalscope.llm.symbols import PackedTexts
from rentalscope.sources import files

ID_BITS = 20

# Memory budget for each worker's word cache, and the overhead per cached word.
_REMEMBERED_BYTES = 160 << 20
_BYTES_PER_WORD = 160
_WORDS_PER_CALL = 32
# Appended to a SentencePiece model, this message sets normalizer_spec.add_dummy_prefix to false.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"
# Lookup table of the byte values that can be the last byte of a UTF-8 whitespace character.
_ENDS_BLANK = np.isin(
    range(256), [chr(n).encode()[-1] for n in range(0x3001) if chr(n).isspace()]
)


class TokenBatch(NamedTuple):
    """Concatenated token ids and end offsets for a batch of texts, with token counts per text."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


class _Vocabulary:
    """A tokenizer's token bytes and encode function, with the token ids of cached words."""

    def __init__(
        self, token_bytes: list[bytes], encode: Callable[[str], list[int]]
    ) -> None:
        if len(token_bytes) > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have up to {1 << ID_BITS} tokens.")
        self._token_bytes = token_bytes
        self._encode = encode
        self.lengths = np.array([len(token) for token in token_bytes])
        self._word_ids = array("i")
        self._word_offsets = array("q", [0])

    def ids_of(self, text: bytes) -> list[int]:
        """Return the token ids of ``text``, or an empty list if they do not decode back to it."""
        ids = self._encode(text.decode())
        return (
            ids
            if b"".join([self._token_bytes[token_id] for token_id in ids]) == text
            else []
        )

    def learn(self, words: PackedTexts, chunk_bounds: list[int]) -> None:
        """Encode and cache ``words``. Cached words are indexed in insertion order.

        Tokenizer calls are expensive, so the words between consecutive ``chunk_bounds`` are encoded
        as a single text.
        """
        data = words.data.tobytes()
        offsets = words.offsets.tolist()
        ids, encoded_lengths = [], words.lengths
        for start, end in pairwise(chunk_bounds):
            ids += (chunk_ids := self.ids_of(data[offsets[start] : offsets[end]]))
            for i in () if chunk_ids else range(start, end):
                ids += (word_ids := self.ids_of(data[offsets[i] : offsets[i + 1]]))
                encoded_lengths[i] *= bool(word_ids)
        token_ends = np.cumsum(self.lengths[ids])
        word_ends = np.cumsum(encoded_lengths)
        ends = len(self._word_ids) + np.searchsorted(token_ends, word_ends, "right")
        self._word_offsets.extend(ends.tolist())
        self._word_ids.extend(ids)

    def forget_from(self, word_index: int) -> None:
        """Evict all cached words from ``word_index`` onward."""
        del (
            self._word_ids[self._word_offsets[word_index] :],
            self._word_offsets[word_index + 1 :],
        )

    def recall(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-word token counts for the given cache indices."""
        offsets = np.asarray(self._word_offsets)
        starts = offsets[words]
        sizes = offsets[words + 1] - starts
        return np.asarray(self._word_ids)[arrays.concat_ranges(starts, sizes)], sizes

    def breaks_before(self, delimiter: int) -> bool:
        """Return whether text can be split for encoding wherever ``delimiter`` follows a word."""
        preceding_bytes = [
            previous
            for token in self._token_bytes
            if token.find(delimiter, 1) > 0
            for previous, byte in zip(token, token[1:], strict=False)
            if byte == delimiter
        ]
        return _ENDS_BLANK[preceding_bytes].all() and bool(
            self.ids_of(bytes([delimiter]) + b"a")
        )


class _WordCache:
    """A size-bounded, per-worker cache of encoded words."""

    def __init__(self, *vocabularies: _Vocabulary) -> None:
        self.vocabularies = vocabularies
        self.blanks = [
            byte for byte in b" \n" if all(v.breaks_before(byte) for v in vocabularies)
        ]
        self._numbers, self._bytes = {}, 0

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, adding new words. Indices are valid until the next call."""
        if self._bytes > _REMEMBERED_BYTES:
            self._forget_latest()
        dict_encoded = words.dictionary_encode()
        cache = self._numbers
        first_new_index = len(self._numbers)
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.array(
            [cache.setdefault(word, len(cache)) for word in unique_words]
        )
        new_words = PackedTexts(
            dict_encoded.dictionary.filter(cache_indices >= first_new_index)
        )
        self._bytes += (new_words.lengths + _BYTES_PER_WORD).sum()

        continues_chunk = ~_ENDS_BLANK[new_words.data[new_words.offsets[:-1] - 1]]
        continues_chunk &= np.isin(new_words.data[new_words.offsets[:-1]], self.blanks)
        continues_chunk[::_WORDS_PER_CALL] = False
        chunk_bounds = [
            *np.flatnonzero(~continues_chunk).tolist(),
            len(continues_chunk),
        ]
        for vocabulary in self.vocabularies:
            vocabulary.learn(new_words, chunk_bounds)
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _forget_latest(self) -> None:
        """Evict the most recently added words, since frequent words tend to be cached early."""
        while self._bytes > _REMEMBERED_BYTES * 3 // 4:
            self._bytes -= len(self._numbers.popitem()[0]) + _BYTES_PER_WORD
        for vocabulary in self.vocabularies:
            vocabulary.forget_from(len(self._numbers))


@dataclass(frozen=True)
class TokenizerPair:
    """Serialized tokenizers A (byte-level BPE, as JSON) and B (a SentencePiece BPE model)."""

    byte_bpe: bytes
    piece_bpe: bytes

    @classmethod
    def load(
        cls, spark: SparkSession, byte_bpe_path: str, piece_bpe_path: str
    ) -> "TokenizerPair":
        """Read both tokenizer files from any storage. Executors do not need access to them."""
        return cls(
            files.read_bytes(spark, byte_bpe_path),
            files.read_bytes(spark, piece_bpe_path),
        )

    @property
    def id_bytes(self) -> int:
        """The number of bytes (2 or 4) needed to store any token id from either vocabulary."""
        return (
            2
            if all(len(v.lengths) <= 1 << 16 for v in self._lexicon.vocabularies)
            else 4
        )

    def encode(self, texts: pa.Array) -> list[TokenBatch]:
        """Encode each text, prefixed with a space, with A and B. Special tokens are plain text.

        Empty texts have no tokens, nor do texts that either tokenizer cannot encode losslessly.
        """
        words, text_indices = self._words(texts)
        cache_indices = self._lexicon.look_up(words)
        vocabularies = self._lexicon.vocabularies
        encodings = [vocabulary.recall(cache_indices) for vocabulary in vocabularies]
        has_tokens = pc.binary_length(texts).to_numpy() > 0
        for _, sizes in encodings:
            has_tokens[text_indices[sizes == 0]] = False

        result = []
        for vocabulary, (ids, sizes) in zip(vocabularies, encodings, strict=True):
            counts = np.bincount(text_indices, sizes).astype(np.int64)
            ids = ids[np.repeat(has_tokens, counts)]
            result.append(
                TokenBatch(ids, np.cumsum(vocabulary.lengths[ids]), counts * has_tokens)
            )
        return result

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words with leading whitespace, and return them with their text indices."""
        prefixed = PackedTexts(pc.binary_replace_slice(texts, 0, 0, " "))
        is_start = np.zeros(len(prefixed.data) + 1, bool)
        for delimiter in self._lexicon.blanks:
            positions = np.flatnonzero(prefixed.data == delimiter)
            is_start[positions] = ~_ENDS_BLANK[prefixed.data[positions - 1]]
        is_start[prefixed.offsets] = True
        offsets = np.flatnonzero(is_start)
        words_per_text = np.diff(np.searchsorted(offsets, prefixed.offsets))
        return arrays.to_binary_array(prefixed.data, offsets), arrays.parent_indices(
            words_per_text
        )

    @cached_property
    def _lexicon(self) -> _WordCache:
        return _WordCache(
            _load_byte_level_vocabulary(self.byte_bpe),
            _load_sentencepiece_vocabulary(self.piece_bpe),
        )


def _load_byte_level_vocabulary(content: bytes) -> _Vocabulary:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Visible Latin-1 characters map to their own byte; other bytes use code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(remapped_bytes, start=256))
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    token_bytes = [
        token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]
    return _Vocabulary(
        token_bytes, lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )


def _load_sentencepiece_vocabulary(content: bytes) -> _Vocabulary:
    model = sentencepiece.SentencePieceProcessor(
        model_proto=content + _NO_LEADING_SPACE
    )

    def decode_token(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace("▁", " ").encode()

    return _Vocabulary(
        [decode_token(token_id) for token_id in range(model.get_piece_size())],
        model.encode,
    )
