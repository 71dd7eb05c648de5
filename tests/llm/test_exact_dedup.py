"""Tests for exact deduplication."""

from rentalscope.llm.exact_dedup import drop_duplicates, duplicate_groups
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    texts = {5: "a b", 3: "ab", 9: "a\x0b\tb", 8: "a\r\nb", 1: "A b", 2: "a b"}
    groups = collect_by_id(
        duplicate_groups(make_corpus(spark, texts)), "keep_id", "group_size", "kept"
    )
    assert groups == {
        **dict.fromkeys([5, 3, 9], (8, 4, False)),
        8: (8, 4, True),
        1: (1, 1, True),
        2: (2, 1, True),
    }


def test_handles_hash_collisions_and_skewed_groups(spark, as_if_large):
    texts = ["hot" if n % 3 == 0 else f"text {n % 700}" for n in range(3000)]
    groups = collect_by_id(
        duplicate_groups(make_corpus(spark, texts), hash_bits=8),
        "keep_id",
        "group_size",
    )
    assert groups == {
        n: (texts.index(text), texts.count(text)) for n, text in enumerate(texts)
    }


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_corpus(spark)
    keep_ids = collect_edge_case_results(duplicate_groups(documents), "keep_id")
    assert keep_ids == {1: 1, 2: 1, None: 1, 3: 5, 4: 5, 5: 5, 6: 6, 7: 7}
    deduplicated = collect_by_id(drop_duplicates(documents), "text", "hash")
    assert sorted(deduplicated) == [1, 5, 6, 7]
    assert deduplicated[7] == ("the text that keeps its id", "hash")
    assert duplicate_groups(documents.limit(0)).isEmpty()
