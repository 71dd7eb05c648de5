"""Word shingling and MinHash signatures."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rentalscope.llm import arrays
from rentalscope.llm.corpus import DOC_ID, TEXT, map_text_batches
from rentalscope.llm.symbols import Words

TOKENS, SKETCH_BITS = 128, 64

_SIGNATURE_SCHEMA = f"{DOC_ID} bigint, digest binary, size bigint, tokens array<int>, sketch binary, bits bigint"


def hash_text_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and tokenize the texts, then apply ``hash_word_shingles``."""
    return hash_word_shingles(Words(pc.utf8_lower(texts)), shingle_size)


def hash_word_shingles(
    words: Words, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``shingle_size``-word shingles and the shingle count per text.

    Shorter texts are padded to produce one shingle.
    """
    padding = np.maximum(shingle_size - words.lengths, 0)
    codes = np.insert(words.codes, np.repeat(words.offsets[1:], padding), 0)
    counts = words.lengths + padding - shingle_size + 1
    starts = arrays.lengths_to_offsets(words.lengths + padding)[:-1]
    return (
        arrays.hash_ngrams(codes, shingle_size)[arrays.concat_ranges(starts, counts)],
        counts,
    )


def compute_signatures(texts: DataFrame, shingle_size: int, seed: int) -> DataFrame:
    """Compute each text's shingle ``digest``, shingle count and MinHash ``tokens``.

    ``sketch`` holds the lowest byte of every token, and ``bits`` the lowest bit of the first 64.
    """
    multipliers = (
        np.random.default_rng(seed).integers(0, 1 << 32, TOKENS, np.uint32) | 1
    )

    def compute_batch_signatures(batch: pa.RecordBatch) -> list:
        hashes, counts = hash_text_shingles(batch[TEXT], shingle_size)
        starts = arrays.lengths_to_offsets(counts)[:-1]
        hashes32 = (hashes >> 32).astype(np.uint32)
        tokens = np.column_stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        return [
            batch[DOC_ID],
            [
                hashlib.blake2b(doc_hashes, digest_size=16).digest()
                for doc_hashes in np.split(hashes, starts[1:])
            ],
            counts,
            arrays.to_list_array(
                tokens.view(np.int32).ravel(), TOKENS * np.arange(len(batch) + 1)
            ),
            list(map(bytes, tokens.astype(np.uint8))),
            np.packbits(tokens[:, :SKETCH_BITS] & 1).view(np.int64),
        ]

    return map_text_batches(texts, compute_batch_signatures, _SIGNATURE_SCHEMA)
