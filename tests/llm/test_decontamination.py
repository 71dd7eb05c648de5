"""Tests for block-max WAND against exhaustive scoring, and for detecting injected contamination."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentalscope.llm import bloom, decontamination, queries, wand
from rentalscope.llm.decontamination import (
    ContaminationRules,
    to_completion_items,
    drop_contaminated,
    find_contamination,
)
from rentalscope.llm.wand import BlockMaxIndex
from rentalscope.runtime import create_local_df
from tests.llm.support import (
    PASSAGE,
    collect_by_id,
    make_corpus,
    replace_random_words,
    make_edge_case_corpus,
    collect_edge_case_results,
    random_text,
)
from tests.support import assert_same_rows, collect_records

# Synthetic benchmark item written for these tests.
QUESTION = "Which small river runs past the old mill of Tovu before it reaches the sea?"
ANSWER = "The Lomi"


@pytest.mark.parametrize(
    ("credit", "block_size"), [(0.0, 1), (0.0, 4), (0.15, 8), (0.3, 1000)]
)
def test_wand_matches_exhaustive_scoring(monkeypatch, credit, block_size):
    monkeypatch.setattr(wand, "_POSTINGS_AT_ONCE", 100_000)
    rng = np.random.default_rng(0)
    term_probs = 0.9 / np.arange(1, 201) ** 0.8
    weights = (rng.random((300, 200)) < term_probs) * rng.random((300, 200))
    weights /= np.maximum(weights.sum(axis=1, keepdims=True), 1e-9)
    query_term_mask = rng.random((400, 200)) < term_probs
    entries, terms = np.nonzero(weights)
    query_term_mask[:, terms.max() + 1 :] = False

    index = BlockMaxIndex(
        terms, entries, weights[entries, terms], 0.45, credit, block_size
    )
    query_ids, entry_ids, scores = index.search(*np.nonzero(query_term_mask))
    exhaustive_scores = query_term_mask @ weights.T
    assert 1000 < len(query_ids) < exhaustive_scores.size / 2
    assert sorted(zip(query_ids, entry_ids)) == list(
        zip(*np.nonzero(exhaustive_scores >= 0.45))
    )
    assert scores == pytest.approx(exhaustive_scores[query_ids, entry_ids])


@pytest.mark.parametrize("shard_words", [500_000, 700])
def test_verifies_question_and_answer_overlap_separately(spark, shard_words):
    long_question = random_text("question", 120)
    items = [(1, QUESTION, ANSWER), (1, QUESTION, ANSWER), (2, long_question, None)]
    items += [(3, "the old mill", "the sea"), (4, None, None)]
    items += [(n, random_text(n, 20), random_text(-n - 99, 10)) for n in range(10, 40)]
    texts = [
        f"{random_text('a', 300)} {QUESTION.upper()} {random_text('b', 300)} Answer: “the Lomi”.",
        f"{random_text('c', 7)} {QUESTION.replace(' ', ',\n')}",
        f"{random_text('d', 50)} {replace_random_words(long_question, 0, 6)}",
        f"{random_text('e', 50)} {' '.join(long_question.split()[41:56])} {random_text('f', 50)}",
        " ".join(reversed(QUESTION.split())),
        "The Lomi runs past the old mill, the sea.",
        random_text("g", 500),
    ]
    items = create_local_df(
        spark, items, "item_id bigint, question string, answer string"
    )
    leaks = find_contamination(
        make_corpus(spark, texts), items, shard_words=shard_words
    )
    assert collect_by_id(leaks, "item_id", "question_overlap", "answer_overlap") == {
        0: (1, 1.0, 1.0),
        1: (1, 1.0, 0.0),
        2: (2, pytest.approx(0.9, abs=0.06), 0.0),
        3: (2, 15 / 120, 0.0),
        5: (3, 1.0, 1.0),
    }


def test_detects_short_items_and_unsegmented_text(spark):
    # Synthetic benchmark items written for this test.
    chinese = (
        "哪一条小河在流入大海之前会经过托武村的老磨坊并且在每年春天的时候淹没两岸的稻田"
    )
    rows = [
        (1, "Who built Tovu mill?", "Ana Lomi"),
        (2, chinese, "洛米河"),
        (3, "7 x 8", "56"),
    ]
    texts = [
        f"{random_text(1, 50)} Who built Tovu mill? Answer: Ana Lomi.",
        f"{random_text(2, 50)} Who built Tovu mill? Nobody knows.",
        f"今天的问题是{chinese}答案是洛米河。",
        f"今天的问题是{chinese[:12]}变得很宽。",
        "It says that 7 x 8 = 56.",
        "It says that 7 x 8 is not 54 but 56.",
    ]
    items = create_local_df(
        spark, rows, "item_id bigint, question string, answer string"
    )
    assert collect_by_id(
        find_contamination(make_corpus(spark, texts), items), "item_id"
    ) == {0: 1, 2: 2, 4: 3}


def reference_leak_overlaps(question, answer, text, rules):
    """Reference implementation of the contamination rules for one tokenized item and one text."""
    words = question + answer
    covered = set()
    run_length = 0
    longest_run = 0
    if len(words) < 5:
        return (1.0, 1.0, len(words)) if f" {' '.join(words)} " in f" {text} " else None
    for start in range(len(words) - 4):
        run_length = (
            run_length + 1
            if f" {' '.join(words[start : start + 5])} " in f" {text} "
            else 0
        )
        if run_length:
            covered.update(range(start, start + 5))
            longest_run = max(longest_run, run_length + 4)
    overlaps = []
    match_short_parts = max(len(question), len(answer)) >= 4
    for start, part in ((0, question), (len(question), answer)):
        positions = set(range(start, start + len(part)))
        if match_short_parts and len(part) < 5 and f" {' '.join(part)} " in f" {text} ":
            covered |= positions
        overlaps.append(len(covered & positions) / len(part))
    meets_threshold = max(overlaps) >= rules.min_overlap or longest_run >= rules.min_run
    if meets_threshold and len(covered) >= min(rules.min_words, len(words)):
        return (*overlaps, longest_run)


def bm25_weights(qa_pairs):
    """Compute the standard BM25 weight of each term in each item."""
    lengths = [len(question + answer) for question, answer in qa_pairs]
    term_counts = []
    for (question, answer), length in zip(qa_pairs, lengths):
        ngrams = [
            (question + answer)[start : start + 5]
            for start in range(max(length - 4, 1))
        ]
        short_parts = [part for part in (question, answer) if len(part) < 5 <= length]
        term_counts.append(Counter(map(" ".join, ngrams + short_parts)))
    doc_freqs = Counter(term for item_counts in term_counts for term in item_counts)
    idf = {
        term: np.log(1 + (len(qa_pairs) - df + 0.5) / (df + 0.5))
        for term, df in doc_freqs.items()
    }
    length_norms = 1.2 * (0.25 + 0.75 * np.divide(lengths, np.mean(lengths)))
    return [
        {
            term: idf[term] * tf * 2.2 / (tf + length_norm)
            for term, tf in item_counts.items()
        }
        for item_counts, length_norm in zip(term_counts, length_norms)
    ]


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic items as token lists and as a DataFrame, plus texts that overlap them to varying degrees."""
    sizes = [(8, 8), (9, 30), (30, 8), (16, 16), (20, 20), (4, 4), (6, 2), (60, 60)] * 3
    sizes += [(4, 2), (1, 4), (3, 3), (3, 2), (2, 2), (3, 1)]
    qa_pairs = [
        (random_text(f"q{n}", q).split(), random_text(n, a).split())
        for n, (q, a) in enumerate(sizes)
    ]
    # Items with low term weights due to a shared prefix or repeated n-grams.
    prefix = random_text("opening", 9).split()
    qa_pairs += [
        (prefix + random_text(f"o{n}", n).split(), ["yes"]) for n in range(1, 41)
    ]
    qa_pairs.append((["la", "di"] * 12, ["da"] * 6))
    texts = []
    # Inject full questions and answers, spans near the rule thresholds, and widely separated fragments.
    for question, answer in qa_pairs[:33] + qa_pairs[-2:]:
        injections = [
            [question],
            [answer],
            [question, answer],
            [question[:5], question[-5:]],
        ]
        injections += [
            [(question + answer)[2 : 2 + size]] for size in (7, 8, 10, 12, 13)
        ]
        for fragments in [*injections, [question + answer]]:
            filler = f" {random_text(f'filler{len(texts)}', 40 + len(texts) % 16)} "
            texts.append(
                filler + filler.join(" ".join(fragment) for fragment in fragments)
            )
    texts.append(" ".join(" ".join(question + answer) for question, answer in qa_pairs))
    rows = [
        (n, " ".join(question), " ".join(answer))
        for n, (question, answer) in enumerate(qa_pairs)
    ]
    return (
        qa_pairs,
        create_local_df(spark, rows, "item_id bigint, question string, answer string"),
        texts,
    )


@pytest.mark.parametrize(
    "rules", [ContaminationRules(), ContaminationRules(0.9, min_words=12, min_run=40)]
)
def test_contamination_matches_brute_force_reference(spark, planted, rules):
    qa_pairs, items, texts = planted
    expected = {
        (doc_id, item_id): overlaps
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(qa_pairs)
        if (overlaps := reference_leak_overlaps(*item, text, rules))
    }
    leaks = find_contamination(make_corpus(spark, texts), items, rules).collect()
    assert len(leaks) == len(expected) > 100
    assert {leak[:2]: leak[3:] for leak in leaks} == expected

    weights = bm25_weights(qa_pairs)
    for doc_id, item_id, score, *_ in leaks:
        item_weights = weights[item_id]
        matched_weight = sum(
            weight
            for term, weight in item_weights.items()
            if f" {term} " in f" {texts[doc_id]} "
        )
        assert score == pytest.approx(matched_weight / sum(item_weights.values()))


def test_reports_only_candidates_retrieved_by_wand(spark, planted, monkeypatch):
    _, items, texts = planted
    monkeypatch.setattr(decontamination, "_REACHED", 1e6)
    assert find_contamination(make_corpus(spark, texts), items).isEmpty()


def test_sharding_with_saturated_bloom_filter_gives_same_results_in_one_scan(
    spark, planted, monkeypatch
):
    _, items, texts = planted
    expected = collect_records(find_contamination(make_corpus(spark, texts), items))
    texts_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_reads(batch):
        texts_read.add(len(batch))
        return batch

    monkeypatch.setattr(bloom, "_MOST_WORDS", 3)
    documents = make_corpus(spark, texts).withColumn("text", count_reads("text"))
    assert_same_rows(find_contamination(documents, items, shard_words=800), expected)
    assert texts_read.value == len(texts)


def test_benchmark_leaks_flags_exactly_the_documents_containing_an_item(
    spark, medium_dir
):
    items = collect_records(queries.load(spark, medium_dir, "benchmark"), "item_id")
    results = collect_by_id(
        queries.benchmark_leaks(spark, medium_dir), "contaminated", "item_ids"
    )
    assert any(contaminated for contaminated, _ in results.values())
    for doc_id, text in collect_by_id(queries.load(spark, medium_dir), "text").items():
        expected_item_ids = [item["item_id"] for item in items if item["text"] in text]
        assert results[doc_id] == (bool(expected_item_ids), expected_item_ids)


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_corpus(spark)
    passages = [(None, PASSAGE), (1, None), (2, "")]
    items = to_completion_items(
        create_local_df(spark, passages, "item_id bigint, text string")
    )
    decontaminated = collect_edge_case_results(
        drop_contaminated(documents, items), "score"
    )
    assert decontaminated == dict.fromkeys([3, 4, 5, 7], "score")
    assert find_contamination(documents, items.limit(0)).isEmpty()
    assert find_contamination(documents.limit(0), items).isEmpty()
