"""Near-duplicate detection with MinHash: similarity sketches, LSH banding and exact verification.

Identical shingle sets are deduplicated first. Sets whose sketches match on an entire band share a
bucket, and any two sets in a bucket are a candidate pair. Only the connected components are needed,
so most pairs are never compared:

1. A bucket's hub is the member whose buckets have the largest total size. Each member is compared
   with its hubs, which connects a cluster of near duplicates with one comparison per document.
2. A hub's members are resolved if they now form a single component. Otherwise, a member is pruned
   if too many of its shingles appear in no other component of that hub.
3. The remaining members are compared in tiles of bounded size, skipping already connected pairs.

Bucket sizes are not capped, and the components match those from verifying every candidate pair.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalscope.llm import arrays, fast_sketch, tiling
from rentalscope.llm.components import find_connected_components
from rentalscope.llm.corpus import (
    DOC_ID,
    TEXT,
    ensure_unique_ids,
    map_text_batches,
    inner_join_on_id,
    split_by_bloom_filter,
    staged,
    select_texts,
    anti_join_on_id,
)
from rentalscope.llm.shingles import hash_word_shingles
from rentalscope.llm.symbols import Words
from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import scratch_space

_SIGNATURE_SCHEMA = f"{DOC_ID} bigint, size bigint, digest binary, bands array<bigint>"
_STAR_EDGE_SCHEMA = (
    f"path bigint, {DOC_ID} bigint, size bigint, linked boolean, extras array<bigint>"
)
_EDGE_SCHEMA = "node bigint, root bigint"


@dataclass(frozen=True)
class MinHashDedup:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Texts are tokenized on whitespace, with A-Z lowercased. A text with fewer words than a shingle
    forms a single shingle. Matches are verified on the full sets of 64-bit shingle hashes. Each
    band has ``band_bins`` bins, and the band count is chosen so that a pair exactly at the
    threshold has a false negative rate of at most ``miss_rate``. ``side_size`` bounds the tile size
    and does not affect the result.
    """

    min_percent: int = 80
    shingle_words: int = 5
    band_bins: int = 7
    miss_rate: float = 1e-6
    side_size: int = 250
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.min_percent < 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "Give a percentage between 0 and 100 and a miss rate between 0 and 1."
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet ``miss_rate``."""
        band_match_prob = (self.min_percent / 100) ** self.band_bins
        return math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))

    def components(self, documents: DataFrame) -> DataFrame:
        """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

        Each connected component is identified by its smallest id, which is the document kept.
        Null, empty or blank texts have no shingles and match nothing, not even each other. Texts
        may be any length. Missing and duplicate ids are handled by ``ensure_unique_ids``, other
        columns are ignored, and empty input returns no rows.
        """
        texts = select_texts(ensure_unique_ids(documents))
        compute_signatures = partial(
            self._sets.sign, self.bands, self.band_bins, self.seed
        )
        with scratch_space(texts.sparkSession) as scratch_dir:
            signatures = staged(
                map_text_batches(texts, compute_signatures, _SIGNATURE_SCHEMA),
                scratch_dir,
            )
            by_digest = signatures.filter("size > 0").groupBy("digest")
            deduplicated = by_digest.agg(
                F.min(DOC_ID).alias(DOC_ID),
                F.count("*").alias("n"),
                *[F.first(name).alias(name) for name in ("size", "bands")],
            )
            unique_sets = staged(deduplicated, scratch_dir)
            roots = self._connect(
                self._hubs(unique_sets, scratch_dir), texts, scratch_dir
            ).toDF(DOC_ID, "root")

            duplicate_sets = unique_sets.join(roots, DOC_ID, "left").filter(
                "n > 1 OR root IS NOT NULL"
            )
            digest_roots = duplicate_sets.withColumn("root", F.coalesce("root", DOC_ID))
            with_roots = Lookup(
                digest_roots, ["digest"], ["root"], "n", scratch_dir
            ).attach(signatures, DOC_ID)
            component_id = F.coalesce("root", DOC_ID)
            output_columns = {
                "n_shingles": F.col("size"),
                "component_id": component_id,
                "kept": component_id == F.col(DOC_ID),
            }
            return staged(
                with_roots.withColumns(output_columns).select(DOC_ID, *output_columns)
            )

    def drop_near_duplicates(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component, preserving all columns."""
        return anti_join_on_id(
            ensure_unique_ids(documents), self.components(documents).filter("NOT kept")
        )

    @property
    def _sets(self) -> "_Sets":
        return _Sets(self.shingle_words, self.min_percent)

    def _hubs(self, unique_sets: DataFrame, scratch_dir: str) -> DataFrame:
        """Assign each set to the hubs of its buckets (``path``) and to one ``tile`` per hub."""
        band_entries = unique_sets.select(
            DOC_ID, "size", F.explode("bands").alias("band")
        )
        buckets = staged(
            band_entries.groupBy("band").count().filter("count > 1"), scratch_dir
        )
        # Most entries are in singleton buckets, so prefilter them to avoid shuffling them.
        candidates, _ = split_by_bloom_filter(band_entries, buckets, "band")
        with_bucket_sizes = Lookup(
            buckets, ["band"], ["count"], "count", scratch_dir
        ).attach(candidates, DOC_ID)
        by_set = (
            with_bucket_sizes.filter("count IS NOT NULL").groupBy(DOC_ID, "size")
        ).agg(F.sum("count").alias("company"), F.collect_list("band").alias("bands"))
        members = (
            staged(by_set, scratch_dir)
            .withColumn("band", F.explode("bands"))
            .drop("bands")
        )

        bucket_hubs = members.groupBy("band").agg(
            F.min_by(DOC_ID, F.struct(-F.col("company"), DOC_ID)).alias("path"),
            tiling.count_tile_sides(F.count("*"), F.sum("size"), self.side_size).alias(
                "sides"
            ),
            F.count("*").alias("count"),
        )
        with_hubs = Lookup(
            bucket_hubs, ["band"], ["path", "sides"], "count", scratch_dir
        ).attach(members, DOC_ID)
        tile = F.pmod(F.xxhash64(DOC_ID), F.max("sides")).alias("tile")
        return staged(
            with_hubs.filter(f"path != {DOC_ID}").groupBy("path", DOC_ID).agg(tile),
            scratch_dir,
        )

    def _connect(
        self, hub_assignments: DataFrame, texts: DataFrame, scratch_dir: str
    ) -> DataFrame:
        """Map each non-root set to the smallest id in its connected component."""
        hubs = hub_assignments.withColumn(DOC_ID, F.col("path")).distinct()
        star_texts = inner_join_on_id(
            texts, staged(hub_assignments.unionByName(hubs), scratch_dir)
        )
        star_edges = staged(
            tiling.map_tiles(
                star_texts, self._sets.compare_with_hub, _STAR_EDGE_SCHEMA
            ),
            scratch_dir,
        )
        roots = find_connected_components(
            star_edges.filter("linked").select("path", DOC_ID)
        )

        members = star_edges.join(roots.toDF(DOC_ID, "clique"), DOC_ID, "left")
        members = staged(
            members.withColumn("clique", F.coalesce("clique", DOC_ID)), scratch_dir
        )
        unresolved = staged(self._unsettled(members, scratch_dir), scratch_dir)
        if unresolved.isEmpty():
            return roots
        tiles = staged(
            tiling.deal(
                tiling.with_tile_layout(unresolved, self.side_size, scratch_dir)
            ),
            scratch_dir,
        )
        cross_edges = tiling.map_tiles(
            inner_join_on_id(texts, tiles), self._sets.bridge, _EDGE_SCHEMA
        )
        return find_connected_components(
            staged(roots.union(cross_edges).distinct(), scratch_dir)
        )

    def _unsettled(self, members: DataFrame, scratch_dir: str) -> DataFrame:
        """Return members that could still match a member of another component of the same hub."""
        hub_stats = members.groupBy("path").agg(
            (F.min("clique") < F.max("clique")).alias("is_divided"),
            F.min("size").alias("least_size"),
            F.count("*").alias("count"),
        )
        lookup = Lookup(
            hub_stats, ["path"], ["is_divided", "least_size"], "count", scratch_dir
        )
        unresolved = staged(
            lookup.attach(members, DOC_ID).filter("is_divided"), scratch_dir
        )

        extra_shingles = unresolved.select(
            "path", DOC_ID, "clique", F.explode("extras").alias("shingle")
        )
        shingle_stats = extra_shingles.groupBy("path", "shingle").agg(
            (F.min("clique") < F.max("clique")).alias("is_shared"),
            F.count("*").alias("count"),
        )
        repeated_shingles = shingle_stats.filter("count > 1")
        lookup = Lookup(
            repeated_shingles, ["path", "shingle"], ["is_shared"], "count", scratch_dir
        )
        shared_counts = (
            lookup.attach(extra_shingles, DOC_ID)
            .filter("is_shared")
            .groupBy("path", DOC_ID)
            .count()
        )

        max_overlap = F.col("size") - F.size("extras") + F.zeroifnull("count")
        is_candidate = self._sets.is_link(
            max_overlap, F.col("size"), F.col("least_size")
        )
        candidates = unresolved.join(shared_counts, ["path", DOC_ID], "left").filter(
            is_candidate
        )
        return candidates.select("path", DOC_ID, "size", "clique")


@dataclass(frozen=True)
class _Sets:
    """Executor-side operations on the shingle sets of texts."""

    width: int
    min_percent: int

    def is_link(self, overlap, size, other_size):
        """Check whether the Jaccard similarity meets the threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    def sign(
        self, num_bands: int, band_bins: int, seed: int, batch: pa.RecordBatch
    ) -> list:
        """Compute each set's size, 128-bit digest and band hashes. An empty set's digest is its id."""
        ids, (hashes, sizes) = batch[DOC_ID].to_numpy(), self._of(batch[TEXT])
        digests = [
            (
                hashlib.blake2b(doc_hashes, digest_size=16).digest()
                if len(doc_hashes)
                else doc_id.tobytes()
            )
            for doc_id, doc_hashes in zip(
                ids, np.split(hashes, np.cumsum(sizes)[:-1]), strict=True
            )
        ]
        sketches = fast_sketch.sketch(hashes, sizes, num_bands * band_bins, seed)
        # Each value is specific to one bin, so a band hash can ignore bin order and band index.
        band_hashes = (
            arrays.mix64(sketches).reshape(-1, band_bins).sum(axis=1).view(np.int64)
        )
        return [
            ids,
            sizes,
            digests,
            arrays.to_list_array(band_hashes, num_bands * np.arange(len(ids) + 1)),
        ]

    def compare_with_hub(self, tile: pa.RecordBatch) -> list:
        """Return, per non-hub member, whether it matches the hub and its shingles not in the hub."""
        ids = tile[DOC_ID].to_numpy()
        hub_ids = tile["path"].to_numpy()
        hashes, sizes = self._of(tile[TEXT])
        member_idx = arrays.parent_indices(sizes)
        is_hub = ids == hub_ids
        is_extra = ~arrays.search_sorted(hashes[is_hub[member_idx]], hashes)[0]
        extra_counts = np.bincount(member_idx[is_extra], minlength=len(ids))
        is_match = self.is_link(sizes - extra_counts, sizes, sizes[is_hub])
        extra_shingles = arrays.to_list_array(
            hashes[is_extra].view(np.int64),
            arrays.lengths_to_offsets(extra_counts[~is_hub]),
        )
        return [
            *(column[~is_hub] for column in (hub_ids, ids, sizes, is_match)),
            extra_shingles,
        ]

    def bridge(self, tile: pa.RecordBatch) -> list:
        """Return edges that merge the components with a matching pair in this tile."""
        hashes, sizes = self._of(tile[TEXT])
        adjacency = self.is_link(arrays.overlaps(hashes, sizes), sizes[:, None], sizes)
        component_ids = tile["clique"].to_numpy()
        merged_ids = component_ids[arrays.label_components(adjacency)]
        return [
            endpoints[component_ids != merged_ids]
            for endpoints in (component_ids, merged_ids)
        ]

    def _of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes (concatenated) and their counts."""
        words = Words(pc.ascii_lower(texts))
        hashes, counts = hash_word_shingles(words, self.width)
        has_words = words.lengths > 0
        return arrays.unique_per_list(
            hashes[np.repeat(has_words, counts)], counts * has_words
        )
