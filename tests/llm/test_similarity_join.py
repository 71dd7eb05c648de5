"""Tests for the Chosen Path similarity join and connected components against brute force."""

import random
from itertools import combinations

import pytest

from rentalscope.llm import brute_force, queries
from rentalscope.llm.components import find_connected_components
from rentalscope.llm.similarity_join import ChosenPathJoin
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


def similar_pairs_by_brute_force(texts):
    """Return the Jaccard similarity of every document pair that scores at least 0.8."""
    words_by_id = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        n: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for n, w in words_by_id.items()
    }
    pairs = combinations(sorted(shingles), 2)
    similarities = {
        (a, b): len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])
        for a, b in pairs
    }
    return {pair: value for pair, value in similarities.items() if value >= 0.8}


def classes_of(ids, edges):
    """Map each id to the smallest id in its connected component and its own degree."""
    components = {n: {n} for n in ids}
    degrees = dict.fromkeys(ids, 0)
    for a, b in edges:
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {n: (min(components[n]), degrees[n]) for n in ids}


def test_oversized_buckets_are_split_and_tiled_without_losing_links(spark, as_if_large):
    base = random_text("base", 200)
    chain = [random_text("chain", 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [*[base] * 20, base.upper(), *chain, "two words", "Two  words", "two"]
    texts += [replace_random_words(base, seed, 1 + seed % 4) for seed in range(70)]
    texts += [f"{PASSAGE} {random_text(seed, 40)}" for seed in range(40)]
    random.Random(0).shuffle(texts)
    texts = dict(enumerate(texts))

    join = ChosenPathJoin(recall=0.9999, bucket_size=8)
    actual = collect_by_id(
        join.classes(make_corpus(spark, texts)), "class_id", "n_links"
    )
    assert actual == classes_of(texts, similar_pairs_by_brute_force(texts))


def test_documents_sharing_a_template_are_split_into_small_buckets(spark, monkeypatch):
    texts = [f"{PASSAGE} {random_text(seed, 60)}" for seed in range(3000)]
    texts += [
        replace_random_words(text, seed, 2) for seed, text in enumerate(texts[:50])
    ]
    max_sides, original_tiles = [], brute_force.tiles

    def record_max_sides(bucketed_df):
        max_sides.append(
            bucketed_df.selectExpr("max(array_max(leaves.sides))").first()[0]
        )
        return original_tiles(bucketed_df)

    monkeypatch.setattr(brute_force, "tiles", record_max_sides)
    links = ChosenPathJoin(bucket_size=20).links(make_corpus(spark, texts)).collect()
    assert sorted(link[:2] for link in links) == [(n, 3000 + n) for n in range(50)]
    assert max_sides[0] <= 2


def test_tile_row_count_scales_linearly_for_a_dense_cluster(spark, monkeypatch):
    base = random_text("base", 100)
    tile_row_counts = []
    original_tiles = brute_force.tiles

    def record_tile_row_count(bucketed_df):
        tile_row_counts.append(original_tiles(bucketed_df).count())
        return original_tiles(bucketed_df)

    monkeypatch.setattr(brute_force, "tiles", record_tile_row_count)
    for size in (2000, 8000):
        texts = [replace_random_words(base, seed, 1) for seed in range(size)]
        actual = collect_by_id(
            ChosenPathJoin().classes(make_corpus(spark, texts)), "class_id", "n_links"
        )
        assert actual == dict.fromkeys(range(size), (0, size - 1))
    assert tile_row_counts[1] <= 5 * tile_row_counts[0] <= 5 * 2000


def test_trimmed_documents_are_deduplicated_by_original_text(spark):
    first, other = (
        "\n".join(random_text(10 * n + k, 40) for k in range(5)) for n in range(2)
    )
    originals = dict(
        enumerate([first, *[f"{first}\nline {n}" for n in (1, 2, 3)], other, other])
    )
    trimmed = {
        1: first,
        2: "line 2",
        3: "not from the original",
        4: None,
        5: "",
        6: "unknown id",
    }
    deduplicated_df = ChosenPathJoin().drop_trimmed_copies(
        make_corpus(spark, trimmed), make_corpus(spark, originals)
    )
    assert collect_by_id(deduplicated_df, "text") == {
        doc_id: trimmed[doc_id] for doc_id in (1, 3, 4, 6)
    }


def test_pairs_at_the_threshold_are_found_at_the_target_recall(spark):
    texts = []
    for seed in range(400):
        words = random_text(seed, 54).split()
        texts += [" ".join(words), " ".join(words[:44]), " ".join(words[11:])]
    links = ChosenPathJoin(recall=0.9).links(make_corpus(spark, texts)).collect()
    assert {(left % 3, right - left, jaccard) for left, right, jaccard in links} == {
        (0, 1, 0.8)
    }
    assert 0.9 * 400 <= len(links) == len(set(links))
    assert ChosenPathJoin(recall=0.9).runs() < ChosenPathJoin(recall=0.999).runs()


def test_query_matches_brute_force(spark, small_dir):
    texts = collect_by_id(queries.load(spark, small_dir), "text")
    actual = collect_by_id(
        queries.near_duplicate_classes(spark, small_dir), "class_id", "n_links"
    )
    assert actual == classes_of(texts, similar_pairs_by_brute_force(texts))


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *[(999, n) for n in range(100, 700)], (5000, 5000)]
    roots = dict(
        find_connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 700), 999], 100
    )


def test_rejects_invalid_recall():
    with pytest.raises(ValueError, match="recall below 1"):
        ChosenPathJoin(recall=1)


def test_handles_edge_case_rows(spark):
    documents_df = make_edge_case_corpus(spark)
    assert collect_edge_case_results(
        ChosenPathJoin().classes(documents_df), "class_id", "n_links"
    ) == {
        **dict.fromkeys([1, 2, None], (1, 2)),
        **dict.fromkeys([3, 4, 5], (3, 2)),
        6: (6, 0),
        7: (7, 0),
    }
    assert ChosenPathJoin().classes(documents_df.limit(0)).isEmpty()
