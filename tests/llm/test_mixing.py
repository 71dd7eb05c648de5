"""Tests for topic assignment, raking and sampling to target token shares."""

import random

import numpy as np
import pytest

from rentalscope.llm import queries
from rentalscope.llm.mixing import (
    MarginTarget,
    Mixture,
    build_document_profiles,
    sample_to_targets,
)
from rentalscope.llm.raking import rake
from rentalscope.runtime import create_local_df
from tests.llm.support import (
    collect_by_id,
    make_edge_case_corpus,
    collect_edge_case_results,
)
from tests.support import collect_records


@pytest.fixture(scope="module")
def profiles(spark):
    """Return 30,000 document profiles, a third of them from a single, mostly English source."""
    source_expr = "if(id % 3 = 0, 'web', concat('site', pmod(hash(id), 20)))"
    lang_expr = "if(pmod(hash(id, 1), 10) < if(id % 3 = 0, 9, 5), 'en', 'de')"
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        f"{source_expr} AS source",
        f"{lang_expr} AS lang",
        "pmod(hash(id, 2), 3) AS topic",
        "pmod(hash(id, 3), 500) AS tokens",
    )


def shares(pdf, column, weight_col):
    weighted_tokens = (pdf["tokens"] * pdf[weight_col]).groupby(pdf[column]).sum()
    return (weighted_tokens / weighted_tokens.sum()).to_dict()


def test_raking_matches_both_margins_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    sampled = tokens * rake(tokens, codes, [np.array([30.0, 70]), np.array([50.0, 50])])
    assert [sampled[:2].sum(), sampled[::2].sum(), sampled.sum()] == pytest.approx(
        [30, 50, 100]
    )
    assert sampled[0] * sampled[3] / (sampled[1] * sampled[2]) == pytest.approx(6)


def test_raking_redistributes_shortfall_of_capped_cell():
    tokens = np.array([1000.0, 10, 1000, 200])
    codes = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    rates = rake(tokens, codes, [np.array([500.0, 200]), np.array([520.0, 180])])
    assert tokens * rates == pytest.approx([490, 10, 30, 170])


def test_sample_matches_all_three_margins(profiles):
    margins = [
        MarginTarget("source", {"web": 0.2, "absent": 0.0}),
        MarginTarget("lang", exponent=0),
        MarginTarget("topic", {"0": 0.5, "1": 0.5}),
    ]
    sampled_df = sample_to_targets(profiles, margins, token_share=0.3)
    pdf = sampled_df.toPandas()
    for weight_col, tolerance in (("probability", 1e-6), ("selected", 0.02)):
        assert shares(pdf, "source", weight_col)["web"] == pytest.approx(
            0.2, abs=tolerance
        )
        assert shares(pdf, "lang", weight_col) == pytest.approx(
            {"en": 0.5, "de": 0.5}, abs=tolerance
        )
        assert shares(pdf, "topic", weight_col) == pytest.approx(
            {0: 0.5, 1: 0.5, 2: 0}, abs=tolerance
        )
        assert np.average(pdf[weight_col], weights=pdf["tokens"]) == pytest.approx(
            0.3, abs=tolerance
        )
    resampled_df = sample_to_targets(profiles.repartition(5), margins, token_share=0.3)
    assert collect_by_id(resampled_df, "selected") == collect_by_id(
        sampled_df, "selected"
    )


def test_probabilities_match_iterative_proportional_fitting(profiles):
    pdf = sample_to_targets(profiles, queries.MARGINS, token_share=0.3).toPandas()
    weights = pdf["tokens"].astype(float)
    for column in ("source", "lang", "topic") * 50:
        sqrt_tokens = pdf.groupby(column)["tokens"].sum() ** 0.5
        targets = 0.3 * pdf["tokens"].sum() * sqrt_tokens / sqrt_tokens.sum()
        weights *= pdf[column].map(targets / weights.groupby(pdf[column]).sum())
    assert np.allclose(pdf["probability"] * pdf["tokens"], weights, rtol=1e-7)
    assert pdf.filter(like="_residual").to_numpy().max() < 1e-9


def test_equal_sized_sources_get_equal_probability(spark):
    uniform_df = spark.range(1000).selectExpr(
        "id AS doc_id", "string(id) AS source", "100 AS tokens"
    )
    probabilities = sample_to_targets(
        uniform_df, [MarginTarget("source", exponent=0.5)]
    ).toPandas()["probability"]
    assert [probabilities.min(), probabilities.max()] == pytest.approx([0.5, 0.5])


def test_distributed_raking_meets_targets_for_high_cardinality_margin(
    spark, as_if_large
):
    profiles_df = spark.range(1200).selectExpr(
        "id AS doc_id",
        "id DIV 2 AS source",
        "id % 2 AS lang",
        "(500 + id DIV 2) * (1 + id % 2) + pmod(hash(id), 20) AS tokens",
    )
    margins = [MarginTarget("source", exponent=0.5), MarginTarget("lang", exponent=0.5)]
    distributed_df = sample_to_targets(profiles_df, margins, local_bytes=0)
    pdf = distributed_df.toPandas()
    for column in ("source", "lang"):
        sqrt_tokens = pdf.groupby(column)["tokens"].sum() ** 0.5
        assert shares(pdf, column, "probability") == pytest.approx(
            dict(sqrt_tokens / sqrt_tokens.sum())
        )
    in_memory = collect_by_id(sample_to_targets(profiles_df, margins), "probability")
    assert collect_by_id(distributed_df, "probability") == pytest.approx(
        in_memory, abs=1e-12
    )


def test_scarcest_value_limits_sample_size(profiles):
    pdf = sample_to_targets(
        profiles, [MarginTarget("source", {"site3": 0.5})]
    ).toPandas()
    assert shares(pdf, "source", "probability")["site3"] == pytest.approx(0.5)
    assert pdf["probability"].max() == pytest.approx(1)


@pytest.mark.parametrize("local_bytes", [1 << 20, 0])
def test_rare_values_are_fully_sampled_and_others_fill_budget(spark, local_bytes):
    rows = [(1, None, 100), (2, "fr", 14_900), (3, "de", 35_000), (4, "en", 50_000)]
    skewed_df = create_local_df(
        spark, rows, "doc_id bigint, lang string, tokens bigint"
    )
    sampled_df = sample_to_targets(
        skewed_df, [MarginTarget("lang", exponent=0)], local_bytes=local_bytes
    )
    assert collect_by_id(sampled_df, "probability") == pytest.approx(
        {1: 1, 2: 1, 3: 0.5, 4: 0.35}
    )


@pytest.mark.parametrize("local_bytes", [1 << 20, 0])
def test_conflicting_margins_are_averaged_and_residuals_logged(
    spark, caplog, local_bytes
):
    rows = [(1, "a", "en", 1000), (2, "b", "de", 1000), (3, "c", "fr", 1000)]
    correlated_df = create_local_df(
        spark, rows, "doc_id bigint, source string, lang string, tokens bigint"
    )
    margins = [
        MarginTarget("source", {"a": 0.5, "b": 0.3}),
        MarginTarget("lang", {"en": 0.4, "de": 0.4}),
    ]
    sampled_df = sample_to_targets(
        correlated_df, margins, token_share=1 / 3, local_bytes=local_bytes
    )
    assert collect_by_id(sampled_df, "probability") == pytest.approx(
        {1: 0.45, 2: 0.35, 3: 0.2}
    )
    assert collect_by_id(sampled_df, "source_residual", "lang_residual")[
        1
    ] == pytest.approx((0.05, 0.05))
    assert "source is off by 5%" in caplog.text and "lang is off by 5%" in caplog.text


def test_budget_is_met_when_fully_sampled_value_conflicts_with_another_margin():
    tokens = np.array([100.0, 100, 800])
    codes = [np.array([0, 0, 1]), np.array([0, 1, 2])]
    sampled = tokens * rake(
        tokens, codes, [np.array([200.0, 300]), np.array([90.0, 60, 350])]
    )
    assert sampled.sum() == pytest.approx(500)
    assert 150 < sampled[:2].sum() < 200 and 60 < sampled[1] < 100


def test_report_lists_token_allocation_per_value_on_small_corpus(spark, small_dir):
    profiles_df = build_document_profiles(queries.load(spark, small_dir))
    mixture = Mixture.fit(profiles_df, queries.MARGINS)
    pdf = mixture.sample(profiles_df).toPandas()
    assert pdf["probability"].min() > 1e-3 and max(mixture.residuals().values()) < 0.01
    assert np.average(pdf["probability"], weights=pdf["tokens"]) == pytest.approx(0.5)
    report = collect_records(mixture.report())
    assert len(report) == 20 + 4 + 8
    for row in report:
        group = pdf[pdf[row["margin"]].astype(str) == row["value"]]
        assert row["expected"] == pytest.approx(group["tokens"] @ group["probability"])
        assert row["target"] <= row["tokens"] == group["tokens"].sum()


def test_recovers_synthetic_topics_across_languages(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(3000):
        lang, true_topic = rng.choice(["en", "en", "de"]), min(doc_id % 7, 4)
        words = [f"{lang}{int(rng.paretovariate(0.5))}" for _ in range(120)]
        words += [f"name{true_topic}x{rng.randrange(40)}" for _ in range(30)]
        rows.append((doc_id, " ".join(words), lang, "web"))
    documents = create_local_df(
        spark, rows, "doc_id bigint, text string, lang string, source string"
    )
    topic_by_id = collect_by_id(build_document_profiles(documents, topics=5), "topic")
    assert len({topic_by_id[true_topic] for true_topic in range(5)}) == 5
    assert (
        np.mean(
            [topic == topic_by_id[min(n % 7, 4)] for n, topic in topic_by_id.items()]
        )
        > 0.99
    )
    assert (
        collect_by_id(
            build_document_profiles(documents.repartition(3), topics=5), "topic"
        )
        == topic_by_id
    )


def test_source_mixture_query_smooths_every_margin(spark, medium_dir):
    pdf = queries.source_mixture(spark, medium_dir).toPandas().assign(everything=1)
    for column in ("source", "lang", "topic"):
        sqrt_shares = {
            value: share**0.5
            for value, share in shares(pdf, column, "everything").items()
        }
        expected = {
            value: sqrt_share / sum(sqrt_shares.values())
            for value, sqrt_share in sqrt_shares.items()
        }
        assert shares(pdf, column, "probability") == pytest.approx(expected, abs=1e-3)


def test_handles_edge_case_rows(spark):
    def sample_mixture(documents):
        return sample_to_targets(build_document_profiles(documents), queries.MARGINS)

    assert set(
        collect_edge_case_results(
            build_document_profiles(make_edge_case_corpus(spark)), "topic"
        ).values()
    ) == {"topic"}
    documents = make_edge_case_corpus(spark).drop("topic")
    sampled = collect_edge_case_results(
        sample_mixture(documents), "tokens", "topic", "probability"
    )
    assert sampled[3] == sampled[4] == (0, 0, 0.0)
    assert sampled[1] == sampled[None] and sampled[1][0] == sampled[2][0] == 60
    assert sampled[6][0] == 200_060 and all(
        0 < sampled[n][2] <= 1 for n in (1, 2, 6, 7)
    )
    assert sample_mixture(documents.limit(0)).isEmpty()

    rows = [(1, None, 8, "x", "y"), (2, None, None, "x", "y"), (3, "web", -4, "x", "y")]
    schema = (
        "doc_id bigint, source string, tokens bigint, rate string, probability string"
    )
    sampled = sample_to_targets(
        create_local_df(spark, rows, schema), [MarginTarget("source")]
    )
    assert collect_by_id(sampled, "rate", "probability") == {
        1: ("x", 0.5),
        2: ("x", 0.5),
        3: ("x", 0.0),
    }
