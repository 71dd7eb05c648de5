"""Test the compression-based quality classifier on held-out data and against a reference implementation."""

import math
import os
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from rentalscope.llm import queries
from rentalscope.llm.quality import QualityModel
from rentalscope.runtime import create_local_df
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    random_text,
)
from tests.support import collect_records


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return queries.train_quality_model(queries.load(spark, data_dir), data_dir)


@pytest.mark.parametrize("label", [0, 1])
def test_score_is_stable_across_document_lengths(spark, data_dir, model, label):
    labels = queries.load(spark, data_dir, "labels").where(F.col("quality") == label)
    held_out_df = (
        queries.load(spark, data_dir)
        .where(queries.is_held_out())
        .join(labels, "doc_id")
    )
    long_text = "\n".join(row["text"] for row in collect_records(held_out_df, "doc_id"))
    long_text *= math.ceil(2_000_000 / len(long_text))
    texts = {size: long_text[:size] for size in (50_000, 500_000, 2_000_000)}
    scores = collect_by_id(model.score(make_corpus(spark, texts)), "score")
    assert scores == pytest.approx(dict.fromkeys(texts, label), abs=0.1)


def test_scores_match_reference_computed_on_full_text(spark, small_dir, model):
    documents = queries.load(spark, small_dir)
    bad_compressor, good_compressor = (
        zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(content), write_dict_id=False
        )
        for content in model.dictionaries
    )
    for text, score in collect_by_id(model.score(documents), "text", "score").values():
        data, bytes_saved = text.encode(), 0
        n_frames = math.ceil(len(data) / model.frame_bytes)
        for n in range(n_frames):
            frame = data[n * len(data) // n_frames : (n + 1) * len(data) // n_frames]
            bytes_saved += len(bad_compressor.compress(frame)) - len(
                good_compressor.compress(frame)
            )
        margin = (bytes_saved + 64 * model.usual_margin) / (len(data) + 64)
        assert score == pytest.approx(np.interp(margin, model.margins, model.scores))


@pytest.mark.parametrize(
    ("score", "predicted"), [(0.3, 1), (math.nextafter(0.3, 0), 0)]
)
def test_score_threshold_is_inclusive(spark, score, predicted):
    constant_model = QualityModel((b"", b""), 0.0, (0.0,), (score,))
    scored_df = constant_model.score(make_corpus(spark, ["any text"]))
    assert collect_by_id(scored_df, "score", "predicted") == {0: (score, predicted)}


def test_held_out_scores_are_accurate_and_calibrated(spark, data_dir):
    labels = queries.load(spark, data_dir, "labels")
    pdf = queries.quality_scores(spark, data_dir).join(labels, "doc_id").toPandas()
    hash_buckets = pdf["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5
    )
    assert (pdf["held_out"] == (hash_buckets == 0)).all()
    assert (pdf["predicted"] == (pdf["score"] >= 0.3)).all()

    held_out = pdf[pdf["held_out"]]
    acceptance_rates = held_out.groupby("quality")["predicted"].mean()
    assert acceptance_rates[1] > 0.98 and acceptance_rates[0] < 0.2
    assert held_out["score"].mean() == pytest.approx(
        held_out["quality"].mean(), abs=0.02
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    documents = queries.load(spark, small_dir)
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels = queries.load(spark, small_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    model = queries.train_quality_model(documents.repartition(3), str(tmp_path))
    assert model == queries.train_quality_model(documents, small_dir)


@pytest.mark.parametrize(
    ("labels", "share"),
    [
        ([], 0.5),
        ([(0, 1), (0, 1), (1, 1), (2, None), (3, 0), (3, 1), (None, 0), (99, 0)], 0.75),
    ],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, share):
    documents = make_corpus(spark, [random_text(n, 30) for n in range(4)])
    scores = collect_by_id(
        QualityModel.fit(documents, make_labels_df(spark, labels)).score(documents),
        "score",
    )
    assert list(scores.values()) == pytest.approx([share] * 4)


def test_handles_edge_case_rows(spark):
    # Deliberately corrupt every other text to create low-quality examples.
    texts = [random_text(n, 150) for n in range(80)]
    texts[::2] = [text.upper().replace(" ", "$$ ") for text in texts[::2]]
    model = QualityModel.fit(
        make_corpus(spark, texts),
        make_labels_df(spark, [(n, n % 2) for n in range(80)]),
    )
    documents = make_edge_case_corpus(spark)
    rows = collect_records(model.score(documents))
    scores = {row["doc_id"]: row["score"] for row in rows}
    assert len(rows) == documents.count() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[1] == scores[2] == scores[None] > 0.9 and scores[6] > 0.9
    assert scores[3] == scores[4] == 0
    assert model.score(documents.limit(0)).isEmpty()

    small_sample_model = QualityModel.fit(
        documents, make_labels_df(spark, [(1, 1), (3, 0), (4, 0), (6, 1)])
    )
    assert all(
        0 <= row["score"] <= 1
        for row in collect_records(small_sample_model.score(documents))
    )
