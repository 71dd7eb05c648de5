"""Find cliques of near duplicates without pairwise comparisons.

The pivot of an oversized bucket is the set of shingles found in a majority of a small sample of its
members. Suppose a shingle set is missing m of the pivot's p shingles and has e extra ones. By the
triangle inequality, two such sets have an intersection of at least p - m - m' and a union of at
most p + e + e'. So if (p - 2m) / (p + 2e) meets the similarity threshold for both, they are linked.
All sets that are this close to the same pivot form a clique.

Any pivot yields valid cliques. A poor pivot only leaves more pairs to compare.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalscope.llm import arrays
from rentalscope.llm.corpus import (
    DOC_ID,
    TEXT,
    map_text_batches,
    inner_join_on_id,
    staged,
)
from rentalscope.llm.shingles import hash_text_shingles
from rentalscope.llm.tiling import map_tiles
from rentalscope.operators.lookup import Lookup

_PIVOT_SAMPLE_SIZE = 16


def find_cliques(
    oversized_buckets: DataFrame,
    texts: DataFrame,
    shingle_size: int,
    threshold: float,
    scratch_dir: str,
) -> DataFrame:
    """Return ``doc_id`` and ``clique`` for each set close to the pivot of one of its buckets.

    ``oversized_buckets`` has ``path``, ``doc_id`` and the bucket size in ``members``. The clique id
    is a hash of the pivot, so buckets from the same near-duplicate group usually get the same id. A
    set that matches several cliques is assigned to the one with the most members across its buckets.
    """

    def compute_pivot(sample: pa.RecordBatch) -> list:
        hashes, _ = arrays.unique_per_list(
            *hash_text_shingles(sample[TEXT], shingle_size)
        )
        shingles, counts = np.unique(hashes, return_counts=True)
        pivot = shingles[2 * counts > len(sample)]
        return [sample["path"][:1], sample["members"][:1], [pivot.tobytes()]]

    def filter_near_pivot(batch: pa.RecordBatch) -> list:
        hashes, sizes = arrays.unique_per_list(
            *hash_text_shingles(batch[TEXT], shingle_size)
        )
        is_near = []
        for doc_hashes, pivot_bytes in zip(
            np.split(hashes, np.cumsum(sizes)), batch["pivot"], strict=False
        ):
            pivot = np.frombuffer(pivot_bytes.as_py(), np.uint64)
            common = np.count_nonzero(arrays.search_sorted(pivot, doc_hashes)[0])
            missing = len(pivot) - common
            extra = len(doc_hashes) - common
            is_near.append(
                (len(pivot) - 2 * missing) / (len(pivot) + 2 * extra) >= threshold
            )
        return batch.filter(is_near).select([DOC_ID, "clique", "members"]).columns

    is_sampled = F.pmod(F.xxhash64(DOC_ID), F.lit(1 << 40)) / (
        1 << 40
    ) < _PIVOT_SAMPLE_SIZE / F.col("members")
    sampled_df = oversized_buckets.filter(is_sampled).select(
        "path", DOC_ID, "members", F.lit(0).alias("tile")
    )
    pivots = map_tiles(
        inner_join_on_id(texts, sampled_df),
        compute_pivot,
        "path long, members long, pivot binary",
    )
    pivots = staged(pivots.withColumn("clique", F.xxhash64("pivot")), scratch_dir)

    bucket_cliques = Lookup(
        pivots, ["path"], ["clique"], "members", scratch_dir
    ).attach(oversized_buckets, DOC_ID)
    total_members = F.sum("members").alias("members")
    candidates = staged(
        bucket_cliques.dropna(subset="clique")
        .groupBy(DOC_ID, "clique")
        .agg(total_members),
        scratch_dir,
    )
    distinct_pivots = pivots.groupBy("clique").agg(
        F.min("pivot").alias("pivot"), total_members
    )
    pivot_lookup = Lookup(
        distinct_pivots, ["clique"], ["pivot"], "members", scratch_dir
    )
    candidates_with_pivots = pivot_lookup.attach(
        inner_join_on_id(texts, candidates), DOC_ID
    )
    matches = map_text_batches(
        candidates_with_pivots,
        filter_near_pivot,
        f"{DOC_ID} long, clique long, members long",
    )
    best_clique = F.max_by("clique", F.struct("members", "clique")).alias("clique")
    return staged(matches.groupBy(DOC_ID).agg(best_clique), scratch_dir)


def tallies(members: DataFrame, scratch_dir: str) -> DataFrame:
    """Return each set's number of linked documents and the smallest id in its ``clique``.

    Each row of ``members`` is a shingle set representing ``copies`` documents.
    """
    totals = members.groupBy("clique").agg(
        F.sum("copies").alias("documents"),
        F.min(DOC_ID).alias("root"),
        F.count("*").alias("sets"),
    )
    joined_df = Lookup(
        totals, ["clique"], ["documents", "root"], "sets", scratch_dir
    ).attach(members, DOC_ID)
    return joined_df.select(
        DOC_ID, (F.col("documents") - F.col("copies")).alias("n_links"), "root"
    )
