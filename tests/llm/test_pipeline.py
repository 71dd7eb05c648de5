"""Test that each corpus pipeline stage applies its results and handles edge-case input."""

import pytest

import corpus_pipeline
from rentalscope.llm import queries
from rentalscope.runtime import create_local_df, materialize
from tests.llm.support import (
    PASSAGE,
    collect_by_id,
    replace_random_words,
    make_edge_case_corpus,
    collect_edge_case_results,
    random_text,
)
from tests.llm.test_similarity_join import classes_of, similar_pairs_by_brute_force

COLUMNS = list(corpus_pipeline.COLUMNS)


def get_representative_ids(texts):
    return {
        root
        for root, _ in classes_of(texts, similar_pairs_by_brute_force(texts)).values()
    }


def test_each_stage_consumes_previous_stage_output(spark, small_dir):
    docs = queries.load(spark, small_dir)
    stage_texts = [collect_by_id(docs, "text")]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == COLUMNS
        docs = materialize(stage(spark, docs, small_dir))
        assert docs.filter("n_chars != length(text)").isEmpty()
        stage_texts.append(collect_by_id(docs, "text"))
    raw, filtered, line_deduped, doc_deduped, decontaminated, mixture = stage_texts

    labels = collect_by_id(queries.load(spark, small_dir, "labels"), "quality")
    assert filtered.items() < raw.items()
    assert sum(
        (doc_id in filtered) == label for doc_id, label in labels.items()
    ) > 0.9 * len(labels)
    lines = [
        line
        for text in line_deduped.values()
        for line in set(text.split("\n"))
        if len(line) > 20
    ]
    assert (
        line_deduped.keys() == filtered.keys()
        and line_deduped != filtered
        and len(lines) == len(set(lines))
    )
    candidates = {
        doc_id: line_deduped[doc_id]
        for doc_id in get_representative_ids(filtered)
        if line_deduped[doc_id].strip()
    }
    assert (
        set(doc_deduped) == get_representative_ids(candidates)
        and doc_deduped.items() < line_deduped.items()
    )
    benchmark_items = [
        row["text"] for row in queries.load(spark, small_dir, "benchmark").collect()
    ]
    assert decontaminated.items() < doc_deduped.items() and len(
        decontaminated
    ) > 0.9 * len(doc_deduped)
    assert not any(
        item in text for item in benchmark_items for text in decontaminated.values()
    )
    assert mixture and mixture.items() < decontaminated.items()
    assert collect_by_id(corpus_pipeline.run(spark, small_dir), "text") == mixture


def test_removes_multiline_near_duplicates_after_line_dedup(spark, tmp_path):
    originals = [
        "\n".join(random_text(10 * n + line, 40) for line in range(6)) for n in range(5)
    ]
    texts = [
        *originals,
        *[replace_random_words(original, 0, 2) for original in originals],
        originals[0],
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    create_local_df(spark, rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    docs = queries.load(spark, str(tmp_path))
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert collect_by_id(docs, "text") == dict(enumerate(originals))


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    """Return a data directory with no valid labels and a benchmark containing ``PASSAGE``."""
    data_dir = tmp_path_factory.mktemp("side_tables")
    for name, rows, schema in [
        ("labels", [(1, None)], "doc_id bigint, quality int"),
        ("benchmark", [(0, PASSAGE), (1, None)], "item_id bigint, text string"),
    ]:
        create_local_df(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_classifier", {1, 2, 5, 6, 7, None}),
        ("line_dedup", {1, 2, 3, 4, 5, 6, 7, None}),
        ("jaccard_join", {1, 6, 7}),
        ("decontamination", {3, 4, 5, 7}),
    ],
)
def test_filtering_stage_handles_edge_case_rows(spark, side_tables, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, make_edge_case_corpus(spark), side_tables)
    assert result.columns == COLUMNS
    assert set(collect_edge_case_results(result, "doc_id")) == kept
    assert stage(spark, make_edge_case_corpus(spark).limit(0), side_tables).isEmpty()


def test_mixing_stage_handles_edge_case_rows(spark, side_tables):
    mixture = corpus_pipeline.mix_sources(
        spark, make_edge_case_corpus(spark), side_tables
    )
    sampled = collect_edge_case_results(mixture, "tokens")
    assert (
        sampled
        and sampled.items() <= {1: 60, 2: 60, None: 60, 6: 200_060, 7: 6}.items()
    )
    assert corpus_pipeline.mix_sources(
        spark, make_edge_case_corpus(spark).limit(0), side_tables
    ).isEmpty()
