"""Tests for the corpus operators' physical plans and recovery from executor loss."""

import re

import pytest
from pyspark.sql import functions as F

from rentalscope.llm import corpus as shared
from rentalscope.llm.exact_dedup import duplicate_groups
from rentalscope.llm.line_dedup import drop_repeated_lines
from rentalscope.llm.similarity_join import ChosenPathJoin
from rentalscope.llm.suffix_dedup import drop_repeated_bytes
from rentalscope.runtime import materialize
from tests.llm.support import make_corpus, replace_random_words, random_text
from tests.support import assert_same_rows, get_physical_plan, collect_records
from tests.test_recovery import fail_first_attempt, simulate_executor_loss

TEXTS = [
    f"{replace_random_words(random_text(n % 9, 120), n % 27, 1)}\nthe same last line"
    for n in range(60)
]


@pytest.mark.parametrize(
    ("operator", "is_native"),
    [
        (duplicate_groups, True),
        (drop_repeated_lines, True),
        (drop_repeated_bytes, False),
        (ChosenPathJoin().classes, False),
    ],
)
def test_operators_recover_from_failures_and_avoid_expensive_plans(
    spark, monkeypatch, operator, is_native
):
    documents, plans = make_corpus(spark, TEXTS), []

    def materialize_with_executor_loss(df, scratch):
        plans.append(get_physical_plan(df))
        materialized_df = materialize(df, scratch)
        simulate_executor_loss(spark)
        return materialized_df

    monkeypatch.setattr(shared, "materialize", materialize_with_executor_loss)
    result = collect_records(shared.staged(operator(documents)))
    forbidden_pattern = "Cartesian|NestedLoop" + "|Python|Arrow|Pandas" * is_native
    assert len(plans) > 1 and not re.search(forbidden_pattern, "".join(plans))

    monkeypatch.undo()
    assert_same_rows(
        operator(documents.mapInArrow(fail_first_attempt(iter), documents.schema)),
        result,
    )


@pytest.mark.parametrize("most_words", [1, 1 << 22])
def test_id_joins_are_exact_even_with_saturated_bloom_filter(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(shared, "_MOST_WORDS", most_words)
    documents = spark.range(-3000, 3000).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("bits")
    )
    ids = shared.staged(documents.where("doc_id % 7 = 0").select("doc_id"))
    assert_same_rows(
        shared.inner_join_on_id(documents, ids), documents.where("doc_id % 7 = 0")
    )
    assert_same_rows(
        shared.anti_join_on_id(documents, ids), documents.where("doc_id % 7 != 0")
    )
    expected = documents.withColumn("bits", F.expr("IF(doc_id % 7 = 0, -doc_id, NULL)"))
    results = ids.withColumn("bits", -F.col("doc_id"))
    assert_same_rows(shared.left_join_results(documents, results), expected)


@pytest.mark.parametrize("n_keys", [0, 1, 30_000])
def test_bloom_split_has_no_false_negatives_few_false_positives_and_no_join(
    spark, n_keys
):
    documents = spark.range(100_000).select(
        F.nullif("id", F.lit(99_999)).alias("doc_id")
    )
    keys = shared.staged(documents.where(F.col("doc_id") < n_keys))
    candidates_df, unmatched_df = shared.split_by_bloom_filter(documents, keys)
    assert unmatched_df.where(F.col("doc_id") < n_keys).isEmpty()
    assert candidates_df.count() + unmatched_df.count() == 100_000
    assert candidates_df.count() - n_keys < 0.04 * (100_000 - n_keys)
    assert not re.search(
        "Join|Broadcast",
        get_physical_plan(candidates_df) + get_physical_plan(unmatched_df),
    )
