"""Near-duplicate detection by chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each word-shingle set is embedded as 128 MinHash tokens. A run partitions all sets into buckets by a
sampled token, then recursively splits large buckets on further sampled tokens, with no depth limit.
Small buckets are compared by brute force, first by sketch and then exactly. Runs are independent
and execute in parallel; the target recall determines how many are needed.

Bucket sizes are not capped. Exact duplicates are collapsed into one set up front. When a large
bucket's members are too similar to split, those near a pivot are linked without pairwise comparison
(see ``pivots``) and the rest are compared in bounded-size tiles. Each pair is evaluated only in the
first bucket it shares, so links can be counted in place without being materialized as rows.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope.llm import brute_force, pivots, shingles, tiling
from rentalscope.llm.components import find_connected_components
from rentalscope.llm.corpus import (
    DOC_ID,
    ensure_unique_ids,
    inner_join_on_id,
    split_by_bloom_filter,
    staged,
    text_or_empty,
    select_texts,
    anti_join_on_id,
)
from rentalscope.llm.shingles import SKETCH_BITS, TOKENS
from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import checkpoint_with_metrics, scratch_space

_MAX_TOKENS_PER_SPLIT = 8


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are lowercased and split on whitespace, and shingles are compared by 64-bit hash. A text
    that is empty or shorter than a shingle yields one shingle, so it only matches texts with the
    same words. There are no false positives. A pair exactly at the threshold is found with
    probability ``recall``, and more similar pairs with higher probability. Buckets of up to
    ``bucket_size`` sets are considered small.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_size: int = 250
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "Give a positive threshold of at most 1 and a recall below 1."
            )

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` and ``copy_of`` for each document.

        A class is a connected component of the link graph, identified by its smallest id.
        ``n_links`` counts the other documents linked to this one, including exact duplicates.
        ``copy_of`` is the smallest id with the same words, and represents it in ``links``.
        """
        with scratch_space(documents.sparkSession) as scratch_dir:
            texts = select_texts(ensure_unique_ids(documents))
            signatures, sets = self._sets(texts, scratch_dir)
            link_counts = staged(self._tallies(sets, texts, scratch_dir), scratch_dir)
            components = find_connected_components(
                link_counts.select(DOC_ID, "root")
            ).toDF(DOC_ID, "root")
            degrees = link_counts.groupBy(DOC_ID).agg(F.sum("n_links").alias("n_links"))
            set_classes = (
                sets.join(degrees, DOC_ID, "left").join(components, DOC_ID, "left")
            ).withColumns(
                {
                    "class_id": F.coalesce("root", DOC_ID),
                    "n_links": F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1,
                    "copy_of": F.col(DOC_ID),
                }
            )
            defaults = {
                "class_id": F.col(DOC_ID),
                "n_links": F.lit(0),
                "copy_of": F.col(DOC_ID),
            }
            class_lookup = Lookup(
                set_classes.filter("n_links > 0"), ["digest"], list(defaults), "copies"
            )
            doc_classes = class_lookup.attach(
                signatures.select(DOC_ID, "digest"), DOC_ID
            )
            output_cols = [
                F.coalesce(name, default).alias(name)
                for name, default in defaults.items()
            ]
            return staged(doc_classes.select(DOC_ID, *output_cols))

    def links(self, documents: DataFrame) -> DataFrame:
        """Return each linked pair of distinct texts once: ``left_id < right_id``, ``jaccard``."""
        with scratch_space(documents.sparkSession) as scratch_dir:
            texts = select_texts(ensure_unique_ids(documents))
            _, sets = self._sets(texts, scratch_dir)
            tiles = self._candidates(
                sets, self._leaves(sets, scratch_dir), texts, scratch_dir
            )
            return staged(
                brute_force.find_similar_pairs(
                    tiles, self.shingle_words, self.threshold
                )
            )

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each class, preserving all columns."""
        duplicates = self.classes(documents).filter(F.col(DOC_ID) != F.col("class_id"))
        return anti_join_on_id(ensure_unique_ids(documents), duplicates)

    def drop_trimmed_copies(
        self, documents: DataFrame, originals: DataFrame
    ) -> DataFrame:
        """Deduplicate ``documents`` by the classes of their ``originals``, keeping the smallest id.

        Line deduplication strips the shared content from a near duplicate, so the remainder no
        longer resembles the first copy. A document is kept if its id or any of its lines is missing
        from ``originals``, as it was not derived from them. Unmatched originals are ignored.
        """
        documents = ensure_unique_ids(documents)
        originals = select_texts(ensure_unique_ids(originals))
        lines = F.array_remove(F.split(text_or_empty(), "\n"), "")
        lines = F.transform(lines, lambda line: F.xxhash64(line))
        with scratch_space(documents.sparkSession) as scratch_dir:
            unmatched_ids = originals.select(DOC_ID).join(
                documents.select(DOC_ID), DOC_ID, "anti"
            )
            originals = staged(
                anti_join_on_id(originals, staged(unmatched_ids, scratch_dir)),
                scratch_dir,
            )
            linked = self.classes(originals).filter("n_links > 0")
            original_lines = inner_join_on_id(
                originals.select(DOC_ID, lines.alias("before")), linked
            )
            current_lines, _ = split_by_bloom_filter(
                documents.select(DOC_ID, lines.alias("after")), linked
            )
            trimmed = original_lines.join(current_lines, DOC_ID).filter(
                "size(array_except(after, before)) = 0"
            )
            members = staged(trimmed.select(DOC_ID, "class_id"), scratch_dir)
            canonical_ids = members.groupBy("class_id").agg(F.min(DOC_ID).alias(DOC_ID))
            return anti_join_on_id(
                documents, staged(members.join(canonical_ids, DOC_ID, "anti"))
            )

    def runs(self) -> int:
        """Return the fewest runs that reach the target recall at the threshold, at any depth."""
        similarity = np.arange(TOKENS + 1) / TOKENS
        branches, tokens = self._branching()
        survival_prob = np.ones(len(similarity))
        for _ in range(1000):
            survival_prob = 1 - (1 - similarity**tokens * survival_prob) ** branches
        collision_prob = similarity * survival_prob
        collision_prob[: self._least_agreement()] = 0
        for num_runs in range(1, 1000):
            if (
                self._agreement_odds() @ (1 - collision_prob) ** num_runs
                <= 1 - self.recall
            ):
                return num_runs
        raise ValueError("This recall is out of reach with so few tokens per set.")

    def _branching(self) -> tuple[int, int]:
        """Return the branching factor for large buckets and the number of tokens per split.

        A pair at the threshold survives each branch about half the time, and two branches in
        expectation. This margin keeps its detection probability from vanishing with depth.
        """
        sizes = range(1, _MAX_TOKENS_PER_SPLIT + 1)
        tokens = max((size for size in sizes if self.threshold**size >= 0.5), default=1)
        return math.ceil(2 / self.threshold**tokens), tokens

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of tokens shared by a pair at the threshold."""
        p, n = self.threshold, TOKENS
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def _least_agreement(self) -> int:
        """Return a candidate's minimum sketch agreement, using 1% of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 100)
        )

    def _sets(self, texts: DataFrame, scratch_dir: str) -> tuple[DataFrame, DataFrame]:
        """Return per-document signatures, and the distinct ones keyed by their smallest id."""
        signatures = staged(
            shingles.compute_signatures(texts, self.shingle_words, self.seed),
            scratch_dir,
        )
        signature_aggs = [
            F.first(name).alias(name) for name in ("size", "tokens", "sketch", "bits")
        ]
        deduplicated = signatures.groupBy("digest").agg(
            F.min(DOC_ID).alias(DOC_ID), F.count("*").alias("copies"), *signature_aggs
        )
        return signatures, staged(deduplicated, scratch_dir).withColumn(
            "clique", F.lit(None).cast("bigint")
        )

    def _tallies(
        self, sets: DataFrame, texts: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Return rows with a set's id, a partial ``n_links`` count and a connected ``root``."""
        match_params = (self.shingle_words, self.threshold)
        count_dfs = []
        leaves = self._leaves(sets, scratch_dir)
        is_oversized = F.col("members") > self.bucket_size
        oversized = leaves.filter(is_oversized).select(
            "path", DOC_ID, "size", "members"
        )
        if oversized.count():
            cliques = pivots.find_cliques(oversized, texts, *match_params, scratch_dir)
            sets = sets.drop("clique").join(cliques.hint("merge"), DOC_ID, "left")
            count_dfs.append(pivots.tallies(sets.dropna(subset="clique"), scratch_dir))
            oversized = oversized.join(cliques.hint("merge"), DOC_ID, "left")
            tiled = tiling.with_tile_layout(oversized, self.bucket_size, scratch_dir)
            leaves = leaves.filter(~is_oversized).unionByName(
                tiled, allowMissingColumns=True
            )
        count_dfs.append(
            brute_force.tallies(
                self._candidates(sets, leaves, texts, scratch_dir), *match_params
            )
        )
        return reduce(DataFrame.unionByName, count_dfs)

    def _candidates(
        self, sets: DataFrame, leaves: DataFrame, texts: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Return the tile members that have a candidate match in their tile, with their texts."""
        leaf = F.struct("path", "sides", "core_sides", "in_core")
        leaves_by_doc = leaves.groupBy(DOC_ID).agg(F.collect_list(leaf).alias("leaves"))
        tiles = brute_force.tiles(leaves_by_doc.join(sets, DOC_ID))
        candidates = brute_force.filter_by_sketch_agreement(
            tiles, self._least_agreement()
        )
        return inner_join_on_id(texts, staged(candidates, scratch_dir))

    def _leaves(self, sets: DataFrame, scratch_dir: str) -> DataFrame:
        """Return each set's non-singleton leaf buckets and their number of tile sides."""
        roots = F.array(
            *[F.xxhash64(F.lit(self.seed), F.lit(run)) for run in range(self.runs())]
        )
        frontier = sets.select(DOC_ID, "size", "bits", "tokens", roots.alias("paths"))
        children = _extend_paths(frontier, branches=1, tokens=1)
        leaves = []
        while True:
            assignments = self._placed(children, scratch_dir)
            leaves.append(assignments.filter("splits IS NOT TRUE"))
            to_split = assignments.filter("splits").groupBy(DOC_ID)
            paths = staged(
                to_split.agg(F.collect_list("path").alias("paths")), scratch_dir
            )
            if not paths.count():
                core_defaults = {"core_sides": F.lit(0), "in_core": F.lit(False)}
                return reduce(DataFrame.unionByName, leaves).withColumns(core_defaults)
            frontier = staged(
                inner_join_on_id(frontier.drop("paths"), paths), scratch_dir
            )
            children = _extend_paths(frontier, *self._branching())

    def _placed(self, children: DataFrame, scratch_dir: str) -> DataFrame:
        """Return the sets that share a bucket, with its ``members``, ``sides`` and ``splits``."""
        member_count = F.count("*")
        sides = tiling.count_tile_sides(member_count, F.sum("size"), self.bucket_size)
        buckets = children.groupBy("path").agg(
            member_count.alias("members"), sides.alias("sides")
        )
        shared_buckets = buckets.filter("members > 1")
        shared_buckets, metrics = checkpoint_with_metrics(
            shared_buckets, most=F.max("members")
        )
        # Most sets are in singleton buckets; the Bloom filter drops them without a shuffle.
        candidates, _ = split_by_bloom_filter(children, shared_buckets, "path")
        bucket_stats = shared_buckets.withColumn("splits", F.lit(False))
        if (metrics["most"] or 0) > self.bucket_size:
            candidates = staged(candidates, scratch_dir)
            oversized, _ = split_by_bloom_filter(
                candidates,
                shared_buckets.filter(F.col("members") > self.bucket_size),
                "path",
            )
            bucket_stats = shared_buckets.join(
                oversized.groupBy("path").agg(self._splits()), "path", "left"
            )
        lookup = Lookup(
            bucket_stats, ["path"], ["members", "sides", "splits"], "members"
        )
        return staged(
            lookup.attach(candidates, DOC_ID).filter("members IS NOT NULL"), scratch_dir
        )

    def _splits(self) -> Column:
        """Return whether a bucket is oversized after discounting pairs that would still collide."""
        # Two sets agree in a bit with probability (1 + similarity) / 2 (Li and Koenig, 2010).
        bit_biases = [
            2 * F.avg(F.bit_get("bits", F.lit(bit))) - 1 for bit in range(SKETCH_BITS)
        ]
        mean_similarity = sum(bias**2 for bias in bit_biases) / SKETCH_BITS
        branches, tokens = self._branching()
        separable_count = F.count("*") * (1 - branches * mean_similarity**tokens)
        return (separable_count > self.bucket_size).alias("splits")


def _extend_paths(sets: DataFrame, branches: int, tokens: int) -> DataFrame:
    """Extend each path into ``branches`` children by hashing in tokens at sampled positions."""
    parents = sets.select("*", F.explode("paths").alias("parent"))
    children = parents.select(
        "*", F.explode(F.lit(list(range(branches)))).alias("branch")
    )
    position_hashes = [F.xxhash64("parent", "branch", F.lit(i)) for i in range(tokens)]
    sampled_tokens = [
        F.get("tokens", F.pmod(h, F.lit(TOKENS)).cast("int")) for h in position_hashes
    ]
    path = F.xxhash64("parent", "branch", *sampled_tokens)
    return children.select(DOC_ID, "size", "bits", path.alias("path"))
