"""Topics for a corpus that has none, by spherical k-means (Dhillon and Modha, 2001).

A document is a short vector of its hashed, damped word counts. The direction that all texts of its
language share is taken out, so that the clusters tell subjects apart and not languages. In each
round the tasks add up their own vectors by cluster, and only those sums are shuffled. Vectors and
centres are whole numbers, so the topics do not depend on the cluster or on the order of the rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalscope.llm import arrays
from rentalscope.llm.corpus import DOC_ID, sum_over_batches, split_batch_by_size
from rentalscope.llm.symbols import PackedTexts, Words

TERM_VECTOR = "term_vector"

_DIMENSIONS = 256
# The lengths to which documents and centres are scaled before they are rounded.
_DOCUMENT_LENGTH, _CENTRE_LENGTH = 127, 1 << 14
# Languages are hashed to this many slots, so that their directions have a bounded size.
_LANGUAGE_SLOTS = 256
_VECTOR_BATCH_SIZE = 1024
_SEEDINGS, _SEEDING_ROUNDS = 8, 10


def compute_term_vectors(words: Words) -> pa.Array:
    """A ``VECTOR`` for each text. A word counts for or against the dimension that it hashes to."""
    texts, cells = len(words.lengths), 2 * _DIMENSIONS
    cell = arrays.parent_indices(words.lengths) * cells + (words.codes % cells).view(
        np.int64
    )
    damped = np.sqrt(np.bincount(cell, minlength=texts * cells)).reshape(
        texts, 2, _DIMENSIONS
    )
    vectors = _scale_to_norm(damped[:, 0] - damped[:, 1], _DOCUMENT_LENGTH).astype(
        np.int8
    )
    return arrays.to_binary_array(vectors, _DIMENSIONS * np.arange(texts + 1)).cast(
        pa.binary()
    )


def with_topics(
    rows: DataFrame, topics: int = 8, rounds: int = 4, seed_rows: int = 2000
) -> DataFrame:
    """Rows of ``doc_id``, ``lang`` and ``VECTOR``, with a ``topic`` from 0 in place of the vector.

    The first centres are chosen on about ``seed_rows`` documents, and up to ``rounds`` rounds then
    move them to the means of all. A document that is equally near to several centres, such as one
    without words, gets the first. ``rows`` are read once in each round.
    """
    slot = F.pmod(F.xxhash64("lang"), F.lit(_LANGUAGE_SLOTS)).alias("slot")
    vectors = rows.select(DOC_ID, TERM_VECTOR, slot)

    def by_language(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            _sum_by_group(*part, _LANGUAGE_SLOTS) for part in _unpack_vectors(batch)
        )

    languages = sum_over_batches(vectors, by_language, (_LANGUAGE_SLOTS, _DIMENSIONS))
    languages = _scale_to_norm(languages, _CENTRE_LENGTH)
    is_seed = F.pmod(F.xxhash64(DOC_ID), F.lit(max(rows.count(), 1))) < seed_rows
    seeds = vectors.filter(is_seed).toArrow().sort_by(DOC_ID)
    sample = [
        part
        for batch in seeds.to_batches()
        for part in _remove_language_component(batch, languages)
    ]
    centres = _init_centroids(np.vstack([np.zeros((0, _DIMENSIONS)), *sample]), topics)

    def by_topic(batch: pa.RecordBatch) -> np.ndarray:
        parts = _remove_language_component(batch, languages)
        return sum(
            _sum_by_group(subjects, _assign_clusters(subjects, centres), topics)
            for subjects in parts
        )

    for _ in range(rounds):
        before, centres = centres, _update_centroids(
            centres, sum_over_batches(vectors, by_topic, centres.shape)
        )
        if np.array_equal(before, centres):
            break

    @F.arrow_udf("int")
    def topic(columns: pa.Array) -> pa.Array:
        parts = _remove_language_component(
            pa.RecordBatch.from_struct_array(columns), languages
        )
        return pa.array(
            np.concatenate([_assign_clusters(part, centres) for part in parts]),
            pa.int32(),
        )

    return rows.withColumn(
        TERM_VECTOR, topic(F.struct(TERM_VECTOR, slot))
    ).withColumnRenamed(TERM_VECTOR, "topic")


def _init_centroids(subjects: np.ndarray, topics: int) -> np.ndarray:
    """The tightest of several clusterings of a few documents, each started as by k-means++."""
    random, attempts = np.random.default_rng(0), []
    subjects = subjects[subjects.any(axis=1)]
    for _ in range(_SEEDINGS):
        centres = np.zeros((topics, _DIMENSIONS))
        for centre in centres[: len(subjects)]:
            cosines = (subjects @ centres.T).max(axis=1) / (
                _DOCUMENT_LENGTH * _CENTRE_LENGTH
            )
            odds = np.maximum(1 - cosines, 1e-3) ** 2
            centre[:] = _scale_to_norm(
                random.choice(subjects, p=odds / odds.sum()), _CENTRE_LENGTH
            )
        for _ in range(_SEEDING_ROUNDS):
            centres = _update_centroids(
                centres,
                _sum_by_group(subjects, _assign_clusters(subjects, centres), topics),
            )
        attempts.append(centres)
    return max(attempts, key=lambda centres: (subjects @ centres.T).max(axis=1).sum())


def _remove_language_component(
    batch: pa.RecordBatch, languages: np.ndarray
) -> Iterator[np.ndarray]:
    """The vectors, a few at a time, without their part along the direction of their language."""
    for vectors, slots in _unpack_vectors(batch):
        usual = languages[slots]
        along = (vectors * usual).sum(axis=1, keepdims=True) / _CENTRE_LENGTH**2
        yield _scale_to_norm(np.rint(vectors - along * usual), _DOCUMENT_LENGTH)


def _assign_clusters(subjects: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (subjects @ centres.T).argmax(axis=1)


def _update_centroids(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return np.where(
        sums.any(axis=1, keepdims=True), _scale_to_norm(sums, _CENTRE_LENGTH), centres
    )


def _sum_by_group(vectors: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    return ((np.arange(groups)[:, None] == group) @ vectors).astype(np.int64)


def _scale_to_norm(vectors: np.ndarray, length: int) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return np.rint(vectors * (length / np.where(norms > 0, norms, 1)))


def _unpack_vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors, a few at a time, and the slots of their languages."""
    for part in split_batch_by_size(
        batch, TERM_VECTOR, _VECTOR_BATCH_SIZE * _DIMENSIONS
    ):
        vectors = (
            PackedTexts(part[TERM_VECTOR]).data.view(np.int8).reshape(-1, _DIMENSIONS)
        )
        yield vectors.astype(np.float64), part["slot"].to_numpy()
