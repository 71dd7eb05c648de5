"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad text. A text's margin is the number
of bytes the good dictionary saves over the bad one, per byte of text. Isotonic regression (Zadrozny
and Elkan, 2002) on out-of-fold margins calibrates the margin to a probability.

The benefit of a dictionary diminishes on long texts, where the compressor can match earlier content
instead. Texts are therefore compressed in equal-sized frames, no longer than an average training
example, and the savings are summed.
"""

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalscope.llm.corpus import (
    DOC_ID,
    TEXT,
    ensure_unique_ids,
    staged,
    text_or_empty,
    select_texts,
)
from rentalscope.runtime import create_local_df, scratch_space, spread

ACCEPT_THRESHOLD = 0.3

_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3
_SMALLEST_FRAME, _LARGEST_FRAME = 512, 8192
# Dictionary training needs many small samples, so each text is split into chunks of this size.
_CHUNK_BYTES = 1024
# Margins of short texts are noisy, so every text is smoothed with a prior equivalent to this many
# extra bytes at the median margin.
_PRIOR_BYTES = 64


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for bad and good text, and a margin-to-score calibration curve."""

    dictionaries: tuple[bytes, bytes]
    usual_margin: float
    margins: tuple[float, ...]
    scores: tuple[float, ...]
    frame_bytes: int = _LARGEST_FRAME

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_examples: int = 2000,
        max_example_bytes: int = 4 << 20,
        dictionary_bytes: int = 256 << 10,
    ) -> "QualityModel":
        """Train on the documents labeled 0 (bad) or 1 (good) in ``labels``.

        Whole texts are randomly sampled from each class, up to ``max_examples`` texts and
        ``max_example_bytes`` in total per class. Calibration weights the classes by their frequency
        in all of ``labels``. Null, conflicting and invalid labels are ignored, as are labels with
        no matching document. If either class has no examples, the model scores every text with the
        smoothed fraction of good labels.
        """
        texts = select_texts(ensure_unique_ids(documents))
        examples, class_sizes = _sample_by_class(
            texts, labels, label_col, max_examples, max_example_bytes
        )
        if not all(examples):
            return cls(
                (b"", b""),
                0.0,
                (0.0,),
                ((class_sizes[1] + 1) / (sum(class_sizes) + 2),),
            )

        mean_bytes = np.mean(
            [len(text) for class_texts in examples for text in class_texts]
        )
        frame_bytes = int(np.clip(mean_bytes, _SMALLEST_FRAME, _LARGEST_FRAME))
        out_of_fold = []
        for fold in range(_NUM_FOLDS):
            train_examples = [
                [t for i, t in enumerate(class_texts) if i % _NUM_FOLDS != fold]
                for class_texts in examples
            ]
            dictionaries = _build_dictionaries(train_examples, dictionary_bytes)
            for class_id, class_texts in enumerate(examples):
                savings = _compute_compression_savings(
                    dictionaries, class_texts[fold::_NUM_FOLDS], frame_bytes
                )
                out_of_fold += [(class_id, *sizes) for sizes in savings]
        class_ids, saved_bytes, lengths = np.transpose(out_of_fold)
        counts = np.bincount(class_ids)
        weights = np.divide(class_sizes, counts)[class_ids]
        raw_margins = saved_bytes / np.maximum(lengths, 1)
        median_margin = float(
            np.quantile(raw_margins, 0.5, weights=weights, method="inverted_cdf")
        )
        # Smooth the targets as in Platt (1999) to avoid overconfidence on small samples.
        targets = np.array([1 / (counts[0] + 2), 1 - 1 / (counts[1] + 2)])[class_ids]
        curve = _fit_isotonic(
            _compute_smoothed_margins(saved_bytes, lengths, median_margin),
            targets,
            weights,
        )
        return cls(
            _build_dictionaries(examples, dictionary_bytes),
            median_margin,
            *curve,
            frame_bytes,
        )

    def score(
        self, documents: DataFrame, threshold: float = ACCEPT_THRESHOLD
    ) -> DataFrame:
        """Add ``score`` (the probability of being good) and ``predicted`` (0 or 1) columns.

        The only input is the full text, regardless of length. Null or empty texts score 0, and
        ``threshold`` is inclusive. All rows are kept, including duplicates and rows with a null id.
        Existing columns with the output names are overwritten, and empty input returns no rows.
        """
        dictionaries, median_margin, *curve, frame_bytes = astuple(self)

        @F.arrow_udf("double")
        def predict_probability(texts: pa.Array) -> pa.Array:
            savings = _compute_compression_savings(
                dictionaries, (text.as_py() for text in texts), frame_bytes
            )
            saved_bytes, lengths = np.reshape(savings, (-1, 2)).T
            return pa.array(
                np.interp(
                    _compute_smoothed_margins(saved_bytes, lengths, median_margin),
                    *curve,
                )
                * (lengths > 0)
            )

        # Mark as nondeterministic, or a filter on the score makes Spark compress every text twice.
        score = predict_probability.asNondeterministic()(text_or_empty().cast("binary"))
        scored_df = spread(documents, keys=()).withColumn("score", score)
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )


def _sample_by_class(
    texts: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> tuple[list[list[bytes]], list[int]]:
    """Return each class's sampled texts in deterministic order, and the full class sizes."""
    spark = texts.sparkSession
    labels_by_doc = labels.filter(F.col(label_col).isin(0, 1)).groupBy(DOC_ID)
    consistent_labels = labels_by_doc.agg(
        F.min(label_col).alias("low"), F.max(label_col).alias("high")
    ).filter("low = high")
    text_sizes = texts.select(DOC_ID, F.octet_length(TEXT).alias("size"))

    sampled_ids, class_sizes = [[], []], []
    with scratch_space(spark) as scratch_dir:
        labeled_df = staged(text_sizes.join(consistent_labels, DOC_ID), scratch_dir)
        for class_id, ids in enumerate(sampled_ids):
            class_df, remaining_bytes = (
                labeled_df.filter(F.col("low") == class_id),
                max_bytes,
            )
            class_sizes.append(class_df.count())
            for row in (
                class_df.orderBy(F.xxhash64(DOC_ID), DOC_ID)
                .limit(max_examples)
                .collect()
            ):
                if row["size"] <= remaining_bytes:
                    remaining_bytes -= row["size"]
                    ids.append(row[DOC_ID])

    sampled_ids_df = create_local_df(
        spark, [[doc_id] for ids in sampled_ids for doc_id in ids], f"{DOC_ID} bigint"
    )
    sampled_texts_df = texts.join(F.broadcast(sampled_ids_df), DOC_ID).select(
        DOC_ID, F.col(TEXT).cast("binary")
    )
    text_by_id = {doc_id: bytes(text) for doc_id, text in sampled_texts_df.collect()}
    return [[text_by_id[doc_id] for doc_id in ids] for ids in sampled_ids], class_sizes


def _build_dictionaries(
    examples: Sequence[Sequence[bytes]], max_bytes: int
) -> tuple[bytes, bytes]:
    """Train one dictionary per class, both the same size to avoid favoring the majority class."""
    size = min(max_bytes, *(sum(map(len, class_texts)) for class_texts in examples))
    chunks_by_class = [
        [
            text[start : start + _CHUNK_BYTES]
            for text in class_texts
            for start in range(0, len(text), _CHUNK_BYTES)
        ]
        for class_texts in examples
    ]
    try:
        trained = [
            zstandard.train_dictionary(
                size, chunks, k=256, d=8, level=_COMPRESSION_LEVEL
            )
            for chunks in chunks_by_class
        ]
        return trained[0].as_bytes(), trained[1].as_bytes()
    except zstandard.ZstdError:
        # Not enough training data: fall back to using the raw text as the dictionary.
        return b"".join(examples[0])[:size], b"".join(examples[1])[:size]


def _compute_compression_savings(
    dictionaries: tuple[bytes, bytes], texts: Iterable[bytes], frame_bytes: int
) -> list[tuple[int, int]]:
    """Return, per text, the bytes the good dictionary saves over the bad one, and its length."""
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(content),
            write_dict_id=False,
        ).compress
        for content in dictionaries
    )
    return [
        (
            sum(
                len(compress_bad(frame)) - len(compress_good(frame))
                for frame in _split_into_frames(text, frame_bytes)
            ),
            len(text),
        )
        for text in texts
    ]


def _split_into_frames(text: bytes, max_bytes: int) -> list[bytes]:
    num_frames = max(-(-len(text) // max_bytes), 1)
    offsets = [len(text) * i // num_frames for i in range(num_frames + 1)]
    return [text[start:end] for start, end in pairwise(offsets)]


def _compute_smoothed_margins(
    saved_bytes: np.ndarray, lengths: np.ndarray, prior_margin: float
) -> np.ndarray:
    return (saved_bytes + prior_margin * _PRIOR_BYTES) / (lengths + _PRIOR_BYTES)


def _fit_isotonic(
    margins: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> list[tuple]:
    """Fit an increasing curve with pool adjacent violators and return its margins and scores."""
    unique_margins, inverse = np.unique(margins, return_inverse=True)
    weight_sums = np.bincount(inverse, weights)
    target_sums = np.bincount(inverse, weights * targets)
    pools = []
    for pool in np.column_stack(
        [weight_sums, weight_sums * unique_margins, target_sums]
    ):
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0] - 1e-12:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_weights, pool_margin_sums, pool_target_sums = np.transpose(pools)
    lower_bound = float(unique_margins[0] - 1)
    upper_bound = float(unique_margins[-1] + 1)
    return [
        (lower_bound, *(pool_margin_sums / pool_weights).tolist(), upper_bound),
        (0.0, *(pool_target_sums / pool_weights).tolist(), 1.0),
    ]
