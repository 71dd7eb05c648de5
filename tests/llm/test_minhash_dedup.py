"""Test fast similarity sketch properties, and check connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from rentalscope.llm import fast_sketch, queries, tiling
from rentalscope.llm.minhash_dedup import MinHashDedup
from tests.llm.support import (
    PASSAGE,
    collect_by_id,
    make_corpus,
    replace_random_words,
    make_edge_case_corpus,
    collect_edge_case_results,
    random_text,
)
from tests.llm.test_similarity_join import classes_of

STRICT_DEDUP = MinHashDedup(min_percent=85, shingle_words=3, side_size=16)
RESULT_COLUMNS = "n_shingles", "component_id", "kept"


def components_by_brute_force(texts):
    tokens = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        n: {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))}
        for n, w in tokens.items()
    }
    shingles = {
        doc_id: doc_shingles - {()} for doc_id, doc_shingles in shingles.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    return {
        n: (len(shingles[n]), root, root == n)
        for n, (root, _) in classes_of(shingles, edges).items()
    }


def random_hashes(*shape):
    return np.random.default_rng(1).integers(0, 2**64, shape, np.uint64)


def test_set_sketch_is_minimum_of_element_sketches():
    sizes = np.array([1, 0, 2, 30, 700])
    elements = random_hashes(sizes.sum())
    singletons = fast_sketch.sketch(elements, np.ones(len(elements), int), 64)
    assert singletons.max() < 2**64 - 1
    for set_sketch, element_sketches in zip(
        fast_sketch.sketch(elements, sizes, 64), np.split(singletons, sizes.cumsum())
    ):
        assert np.array_equal(
            set_sketch, element_sketches.min(axis=0, initial=2**64 - 1)
        )


@pytest.mark.parametrize("union", [20, 200, 2000])
def test_jaccard_estimate_is_unbiased_and_as_precise_as_independent_hashes(union):
    n_pairs = 500
    bins = STRICT_DEDUP.bands * STRICT_DEDUP.band_bins
    subset_size = union * 85 // 100
    elements = random_hashes(n_pairs, union)
    union_sketches = fast_sketch.sketch(elements.ravel(), np.full(n_pairs, union), bins)
    bin_matches = union_sketches == fast_sketch.sketch(
        elements[:, :subset_size].ravel(), np.full(n_pairs, subset_size), bins
    )
    assert bin_matches.mean() == pytest.approx(0.85, abs=0.004)
    assert bin_matches.mean(axis=1).var() < 1.1 * 0.85 * 0.15 / bins
    band_matches = bin_matches.reshape(n_pairs, STRICT_DEDUP.bands, -1).all(axis=2)
    assert band_matches.mean() == pytest.approx(0.85**STRICT_DEDUP.band_bins, rel=0.06)
    assert band_matches.any(axis=1).all()


def test_query_matches_brute_force(spark, small_dir):
    expected = components_by_brute_force(
        collect_by_id(queries.load(spark, small_dir), "text")
    )
    assert (
        collect_by_id(
            queries.near_duplicate_components(spark, small_dir), *RESULT_COLUMNS
        )
        == expected
    )


def test_chains_and_skewed_buckets_match_brute_force(spark, as_if_large):
    base = random_text("base", 150)
    chain = [random_text("chain", 150)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 3))
    distant_variants = [replace_random_words(base, seed, 7) for seed in range(100, 130)]
    texts = [
        *[base] * 20,
        *chain,
        *distant_variants,
        *[replace_random_words(text, 0, 3) for text in distant_variants[:20]],
    ]
    texts += [replace_random_words(base, seed, 1 + seed % 6) for seed in range(90)]
    texts += [f"{PASSAGE} {random_text(seed % 30, seed % 25)}" for seed in range(70)]
    texts += [
        "two words",
        "TWO\twords",
        "two",
        "É b c",
        "é b c",
        "a a a a",
        "a a a",
        "a\xa0a a",
    ]
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts))
    actual = collect_by_id(
        STRICT_DEDUP.components(make_corpus(spark, texts)), *RESULT_COLUMNS
    )
    assert actual == components_by_brute_force(texts)


def test_tiling_finds_edges_between_non_hub_documents(spark, monkeypatch):
    def constant_sketch(elements, sizes, bins, seed):
        return np.tile(np.arange(bins, dtype=np.uint64), (len(sizes), 1))

    monkeypatch.setattr(fast_sketch, "sketch", constant_sketch)
    texts = {
        n: replace_random_words(random_text(n % 17, 80), n, n % 3) for n in range(100)
    }
    actual = collect_by_id(
        STRICT_DEDUP.components(make_corpus(spark, texts)), *RESULT_COLUMNS
    )
    assert actual == components_by_brute_force(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = []
    for seed in range(300):
        words = [f"w{seed}x{pos}" for pos in range(102)]
        texts += [" ".join(words), " ".join(words[:87]), " ".join(words[16:])]
    actual = collect_by_id(
        STRICT_DEDUP.components(make_corpus(spark, texts)), "component_id"
    )
    assert actual == {n: n - (n % 3 == 1) for n in range(900)}


def test_large_clusters_and_shared_passages_produce_few_tile_rows(spark, monkeypatch):
    base = random_text("base", 120)
    tile_row_counts = [0]
    original_deal = tiling.deal
    texts = [replace_random_words(base, seed, 1) for seed in range(3000)]
    texts += [f"{PASSAGE} {random_text(seed, 14)}" for seed in range(3000)]

    def spy_deal(members):
        tile_row_counts.append(original_deal(members).count())
        return original_deal(members)

    monkeypatch.setattr(tiling, "deal", spy_deal)
    actual = collect_by_id(
        STRICT_DEDUP.components(make_corpus(spark, texts)), "component_id"
    )
    assert actual == {n: n * (n >= 3000) for n in range(6000)}
    assert sum(tile_row_counts) < len(texts)


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_corpus(spark)
    actual = collect_edge_case_results(
        MinHashDedup().components(documents), "n_shingles", "component_id"
    )
    assert actual.pop(6)[0] > 199_000
    duplicates = dict.fromkeys([1, 2, None], (56, 1))
    blanks = {n: (0, n) for n in (3, 4, 5)}
    assert actual == {**duplicates, **blanks, 7: (2, 7)}
    deduplicated = collect_edge_case_results(
        MinHashDedup().drop_near_duplicates(documents), "size"
    )
    assert deduplicated == dict.fromkeys([1, 3, 4, 5, 6, 7], "size")
    assert MinHashDedup().components(documents.limit(0)).isEmpty()
