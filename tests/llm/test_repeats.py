"""Test word-level and byte-level substring deduplication against brute force."""

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rentalscope.llm import queries
from rentalscope.llm.substring_dedup import ReferenceBlock, drop_repeated_passages
from rentalscope.llm.suffix_dedup import (
    compute_lcp_array,
    drop_repeated_bytes,
    sort_rotations,
)
from tests.llm.support import (
    PASSAGE,
    VERY_LONG_TEXT,
    collect_by_id,
    make_corpus,
    replace_random_words,
    make_edge_case_corpus,
    collect_edge_case_results,
    random_text,
)


def dedup_bytes_by_brute_force(texts, length):
    """Return the retained bytes and removed spans for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        windows = [data[pos : pos + length] for pos in range(len(data) - length + 1)]
        removed = bytearray(len(data))
        for pos, window in enumerate(windows):
            if window in seen:
                removed[pos : pos + length] = b"\1" * length
        seen.update(windows)
        spans = [
            {"start": m.start(), "end": m.end()} for m in re.finditer(b"\1+", removed)
        ]
        results[doc_id] = (
            bytes(b for b, is_removed in zip(data, removed) if not is_removed),
            spans,
        )
    return results


def dedup_words_by_brute_force(texts, length):
    """Return the retained words for each document."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed = text.encode().split(), set()
        for pos in range(len(words) - length + 1):
            window = tuple(words[pos : pos + length])
            if window in seen:
                removed.update(range(pos, pos + length))
            seen.add(window)
        results[doc_id] = [word for pos, word in enumerate(words) if pos not in removed]
    return results


def make_overlapping_texts():
    """Generate duplicate, near-duplicate, spliced and periodic texts; a third of the corpus shares a passage."""
    rng = random.Random(1)
    bases = [random_text(seed, 150) for seed in range(6)]
    texts = [
        *bases,
        *[bases[0]] * 25,
        "la " * 900,
        "la  la\n" * 40,
        "x" * 3000,
        "x" * 70,
    ]
    texts += [
        replace_random_words(rng.choice(bases), seed, rng.randint(1, 9))
        for seed in range(40)
    ]
    texts += [
        f"{random_text(seed, 4)} {PASSAGE} {random_text(seed % 7, 6)}"
        for seed in range(100, 160)
    ]
    for _ in range(40):
        slices = [
            (rng.choice(bases), rng.randrange(700), rng.randrange(200))
            for _ in range(5)
        ]
        texts.append(
            "".join(base[start : start + size] for base, start, size in slices)
        )
    texts += [" ".join(rng.choices("ab", k=400)) for _ in range(5)]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=120), st.integers(1, 60))
def test_lcp_array_matches_brute_force(text, limit):
    data = np.frombuffer(text.encode(), np.uint8)
    order = sort_rotations(data, limit)
    rotations = [(text * (limit + 1))[pos : pos + limit] for pos in order]
    assert rotations == sorted(rotations)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert compute_lcp_array(data[order - 1], limit).tolist() == [0, *expected]


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=70))
def test_factors_are_longest_previous_matches(words):
    block = ReferenceBlock(np.array([*words, -1]))
    match_lengths = [
        max(
            (len(os.path.commonprefix([words[pos:], words[s:]])) for s in range(pos)),
            default=0,
        )
        for pos in range(len(words))
    ]
    assert block.longest_match(np.arange(len(words))).tolist() == match_lengths

    greedy_factors, pos = [], 0
    while pos < len(words):
        greedy_factors += [(pos, match_lengths[pos])] if match_lengths[pos] else []
        pos += max(match_lengths[pos], 1)
    factors = block.factorize(np.array([0]), np.array([len(words)]), block.has_match(0))
    assert list(zip(*factors)) == greedy_factors


def test_detects_duplicate_window_spanning_two_short_factors(spark):
    texts = ["a b c d e q", "c d e f g h", "a b c d e f g h"]
    result = collect_by_id(
        drop_repeated_passages(make_corpus(spark, texts), window=6),
        "text",
        "removed_spans",
    )
    assert result == {
        0: (texts[0], []),
        1: (texts[1], []),
        2: ("a b ", [{"start": 4, "end": 15}]),
    }


@pytest.mark.parametrize(("length", "block"), [(50, 512 << 10), (50, 6000), (9, 4000)])
def test_byte_dedup_matches_brute_force(spark, length, block):
    texts = make_overlapping_texts()
    result = drop_repeated_bytes(make_corpus(spark, texts), length, block)
    assert collect_by_id(
        result, "kept_bytes", "removed_spans"
    ) == dedup_bytes_by_brute_force(texts, length)


@pytest.mark.parametrize(("length", "block"), [(20, 128 << 10), (20, 1200), (3, 1500)])
def test_passage_dedup_matches_brute_force(spark, length, block):
    texts = make_overlapping_texts()
    result = collect_by_id(
        drop_repeated_passages(make_corpus(spark, texts), length, block), "text"
    )
    kept_words = {doc_id: text.encode().split() for doc_id, text in result.items()}
    assert kept_words == dedup_words_by_brute_force(texts, length)


def test_repeated_bytes_query_matches_brute_force(spark, small_dir):
    texts = collect_by_id(queries.load(spark, small_dir), "text")
    result = collect_by_id(
        queries.repeated_bytes(spark, small_dir), "n_bytes", "n_removed", "n_spans"
    )
    assert any(n_removed for _, n_removed, _ in result.values())
    for doc_id, (kept_bytes, spans) in dedup_bytes_by_brute_force(texts, 50).items():
        n_bytes = len(texts[doc_id].encode())
        assert result[doc_id] == (n_bytes, n_bytes - len(kept_bytes), len(spans))


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    result = drop_repeated_bytes(make_corpus(spark, ["abcdé", "abcdè"]), min_length=4)
    assert collect_by_id(result, "kept_bytes", "text")[1] == (b"\xa8", "�")


@pytest.mark.parametrize("drop", [drop_repeated_bytes, drop_repeated_passages])
def test_handles_edge_case_rows(spark, drop):
    documents = make_edge_case_corpus(spark)
    result = collect_edge_case_results(drop(documents), "text", "start")
    assert {doc_id: text for doc_id, (text, _) in result.items()} == {
        1: PASSAGE,
        **dict.fromkeys([2, None, 3, 4], ""),
        5: " \t\n",
        6: VERY_LONG_TEXT.removesuffix(PASSAGE),
        7: "the text that keeps its id",
    }
    assert {passthrough for _, passthrough in result.values()} == {"start"}
    assert drop(documents.limit(0)).isEmpty()
