"""Tests for token alignment against a brute-force reference that encodes whole texts."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from rentalscope.llm import queries, tokenizer_pair
from rentalscope.llm.galloping import BoundaryIntersection
from rentalscope.llm.token_alignment import (
    SCORE_COLUMNS,
    align,
    count_links,
    score_links,
)
from rentalscope.llm.tokenizer_pair import TokenizerPair
from rentalscope.runtime import materialize
from tests.llm.support import (
    collect_by_id,
    make_corpus,
    make_edge_case_corpus,
    collect_edge_case_results,
    random_text,
)
from tests.support import assert_same_rows, collect_records

A_FILE, B_FILE = (
    os.path.join(os.environ["TOKENIZER_DIR"], n) for n in queries.ALIGNED_FILES
)
A = tokenizers.Tokenizer.from_file(A_FILE)
B = sentencepiece.SentencePieceProcessor(B_FILE)
A.encode_special_tokens = True

PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}

# Fragments that are randomly concatenated to generate edge-case texts.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0  　\x00�'.;é東京😀",
    *[
        "  ",
        " ",
        " ",
        "\n\n",
        "\r\n",
        "word",
        "The",
        "'s",
        "'ll",
        "2024",
        "é",
        "à",
        "…",
    ],
    *["<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>", "=" * 40, "ab" * 30],
]
EDGE_CASE_TEXTS = [
    "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 25)) for n in range(1500)
]


@pytest.fixture(scope="module")
def pair(spark):
    return TokenizerPair.load(spark, A_FILE, B_FILE)


def tokens_with_ends(text):
    """Return the (token id, end byte offset) pairs from each of tokenizers A and B."""
    a = A.encode(f" {text}", add_special_tokens=False)
    b = B.encode(text or "")
    a_bytes = [bytes(map(CHAR_TO_BYTE.get, token)) for token in a.tokens]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if B.is_byte(token)
            else piece.replace("▁", " ").encode()
        )
        for token, piece in zip(b, map(B.id_to_piece, b))
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [], []
    return [
        list(zip(ids, accumulate(map(len, pieces))))
        for ids, pieces in ((a.ids, a_bytes), (b, b_bytes))
    ]


def get_aligned_groups(text):
    a, b = tokens_with_ends(text)
    shared_boundaries = {end for _, end in a} & {end for _, end in b}
    groups_by_side = [[]], [[]]
    for groups, tokens in zip(groups_by_side, (a, b)):
        for token, end in tokens:
            groups[-1].append(token)
            groups += [[]] * (end in shared_boundaries)
    return list(zip(*groups_by_side))[:-1]


def scores_by_brute_force(texts):
    groups = {doc_id: get_aligned_groups(text) for doc_id, text in texts.items()}
    links = {
        n: [link for group in doc_groups for link in product(*group)]
        for n, doc_groups in groups.items()
    }
    counts = Counter(link for doc_links in links.values() for link in set(doc_links))
    max_counts = Counter()
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    rows = []
    for doc_id, doc_groups in groups.items():
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in doc_groups
        )
        scores = (
            *[sum(len(group[side]) for group in doc_groups) for side in (0, 1)],
            len(doc_groups),
            len(links[doc_id]),
            sum(counts[link] == max_counts[link[0]] for link in links[doc_id]),
            sum(counts[link] for link in links[doc_id]),
        )
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        rows.append(
            {
                "doc_id": doc_id,
                **dict(zip(SCORE_COLUMNS, scores)),
                "groups_sha256": digest,
            }
        )
    return rows


@pytest.mark.parametrize("seed", range(4))
def test_galloping_search_matches_numpy_reference(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.choice([0, 1, 2, 70, 5000], 40)
    ends_and_counts = []
    for _ in range(2):
        is_end = rng.random(sizes.sum()) < np.repeat(
            rng.choice([0.002, 0.3, 1], 40), sizes
        )
        is_end[np.cumsum(sizes)[sizes > 0] - 1] = True
        ends = np.flatnonzero(is_end) + 1
        ends_and_counts += [
            ends,
            np.diff(np.searchsorted(ends, np.cumsum(sizes), "right"), prepend=0),
        ]
    intersection, (a, _, b, _) = BoundaryIntersection(*ends_and_counts), ends_and_counts
    for ends, closes_group in zip((a, b), intersection.closes()):
        assert np.array_equal(ends[closes_group], np.intersect1d(a, b))
    expected = np.searchsorted(b, [0, *a[:-1]], "right"), np.searchsorted(b, a) + 1
    assert np.array_equal(intersection.overlaps(), expected)


def test_word_cache_matches_whole_text_encoding_across_evictions(spark, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "_REMEMBERED_BYTES", 60_000)
    small_cache_pair = TokenizerPair.load(spark, A_FILE, B_FILE)
    for start in [*range(0, 400, 20), 380, 0]:
        indices = range(start, start + 20)
        texts = [
            f"{random_text(n, 9)}{'▁' * (n % 7 == 0)} {EDGE_CASE_TEXTS[n]}"
            for n in indices
        ]
        expected_by_side = zip(*map(tokens_with_ends, texts))
        for tokens, expected in zip(
            small_cache_pair.encode(pa.array(texts)), expected_by_side
        ):
            assert tokens.counts.tolist() == list(map(len, expected))
            assert tokens.ids.tolist() == [
                token for doc_tokens in expected for token, _ in doc_tokens
            ]


def test_query_matches_brute_force(spark, small_dir):
    expected = scores_by_brute_force(
        collect_by_id(queries.load(spark, small_dir), "text")
    )
    assert_same_rows(queries.aligned_tokens(spark, small_dir), expected)


def test_query_matches_brute_force_on_edge_case_texts(spark, tmp_path):
    texts = dict(enumerate([None, "a lower ▁ block", *EDGE_CASE_TEXTS]))
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = scores_by_brute_force(texts)
    assert sum(row["n_a"] == 0 for row in expected) == 2 + EDGE_CASE_TEXTS.count("")
    assert_same_rows(queries.aligned_tokens(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("broadcast_pairs", [0, 60])
def test_pairs_over_the_broadcast_limit_fall_back_to_a_join(
    spark, pair, as_if_large, broadcast_pairs
):
    texts = {n: f"{random_text(n % 200, 12)} {EDGE_CASE_TEXTS[n]}" for n in range(400)}
    alignments_df = materialize(align(make_corpus(spark, texts), pair))
    scored_df = score_links(alignments_df, count_links(alignments_df), broadcast_pairs)
    expected = scores_by_brute_force(texts)
    assert_same_rows(
        scored_df, [{name: row[name] for name in scored_df.columns} for row in expected]
    )


def test_overlap_ranges_contain_tokens_with_overlapping_byte_spans(spark, pair):
    for row in collect_records(
        align(make_corpus(spark, EDGE_CASE_TEXTS[:200]), pair, overlaps=True)
    ):
        a, b = (
            [0, *(end for _, end in tokens)]
            for tokens in tokens_with_ends(EDGE_CASE_TEXTS[row["doc_id"]])
        )
        bounds = [
            np.frombuffer(row[name], "<u4")
            for name in ("overlap_starts", "overlap_ends")
        ]
        assert [list(range(*span)) for span in zip(*bounds)] == [
            [n for n in range(len(b) - 1) if b[n] < end and b[n + 1] > start]
            for start, end in zip(a, a[1:])
        ]


def test_counts_links_of_a_group_too_large_to_expand_in_memory(spark, pair):
    text = "er" * 60_000
    link_count = sum(len(a) * len(b) for a, b in get_aligned_groups(text))
    alignments_df = materialize(align(make_corpus(spark, [text]), pair))
    scored_df = score_links(alignments_df, count_links(alignments_df))
    assert link_count > 10**9 and collect_by_id(
        scored_df, "n_links", "n_best", "count_sum"
    ) == {0: (link_count,) * 3}


def test_handles_edge_case_rows(spark, pair):
    alignments_df = materialize(align(make_edge_case_corpus(spark), pair))
    name_collision_df = alignments_df.selectExpr(
        "*", "1 AS row", "2 AS pair", "'old' AS n_a"
    )
    scored_df = score_links(name_collision_df, count_links(alignments_df))
    assert set(collect_edge_case_results(scored_df, "row", "pair").values()) == {(1, 2)}
    scores = collect_edge_case_results(scored_df, *SCORE_COLUMNS)
    assert scores[3] == scores[4] == (0,) * 6 and scores[1] == scores[2] == scores[None]
    assert min(scores[5]) > 0 and scores[6][2] > 200_000 and len(scores) == 8

    empty_df = align(make_edge_case_corpus(spark).limit(0), pair)
    assert score_links(empty_df, count_links(empty_df)).isEmpty()
    assert set(
        collect_edge_case_results(
            score_links(alignments_df, count_links(empty_df)), "n_best"
        ).values()
    ) == {0}
