"""Pairwise comparison within the buckets of a chosen-path join, first by sketch and then exactly.

Each pair is assigned to exactly one tile, in the first bucket that its two members share. Pairs
within a clique are already known to match and are not assigned to any tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalscope.llm import arrays
from rentalscope.llm.corpus import DOC_ID, TEXT
from rentalscope.llm.shingles import hash_text_shingles
from rentalscope.llm.tiling import (
    partition_by_tile,
    deal,
    assigned_pair_mask,
    map_tiles,
    iter_tile_batches,
)


def tiles(bucketed_sets: DataFrame) -> DataFrame:
    """Explode sets that list their buckets in ``leaves`` into one row per set and tile."""
    earlier_paths = F.filter(
        F.col("leaves.path"), lambda path: path < F.col("path")
    ).alias("earlier")
    tiled = deal(bucketed_sets.select("*", F.inline("leaves")))
    return tiled.select(
        "path", "tile", "side", earlier_paths, DOC_ID, "copies", "clique", "sketch"
    )


def filter_by_sketch_agreement(members: DataFrame, min_matches: int) -> DataFrame:
    """Keep members of assigned pairs whose sketches agree in at least ``min_matches`` positions."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in iter_tile_batches(batches):
            sketches = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint8)
            sketches = sketches.reshape(len(batch), -1)
            keep = np.zeros(len(batch), bool)
            for start, size in bounds:
                tile_sketches = sketches[start : start + size]
                is_similar = (
                    np.bitwise_count(
                        (tile_sketches[:, None] == tile_sketches).view(np.uint64)
                    ).sum(axis=2)
                    >= min_matches
                )
                if np.count_nonzero(is_similar) > size:
                    keep[start : start + size] = (
                        is_similar & _deduplicated_pair_mask(batch.slice(start, size))
                    ).any(axis=1)
            yield batch.filter(keep)

    return (
        partition_by_tile(members)
        .mapInArrow(filter_batches, members.schema)
        .drop("sketch")
    )


def tallies(members: DataFrame, shingle_width: int, threshold: float) -> DataFrame:
    """Return each matched member's count of similar documents and component root, per tile."""

    def summarize_tile(tile: pa.RecordBatch) -> list:
        adjacency = _compute_similarities(tile, shingle_width, threshold) > 0
        ids = tile[DOC_ID].to_numpy()
        counts = adjacency @ tile["copies"].to_numpy()
        roots = ids[arrays.label_components(adjacency)]
        return [column[counts > 0] for column in (ids, counts, roots)]

    return map_tiles(
        members, summarize_tile, f"{DOC_ID} bigint, n_links bigint, root bigint"
    )


def find_similar_pairs(
    members: DataFrame, shingle_width: int, threshold: float
) -> DataFrame:
    """Return the matching pairs from all tiles with their Jaccard similarity."""

    def extract_pairs(tile: pa.RecordBatch) -> list:
        similarities = _compute_similarities(tile, shingle_width, threshold)
        ids = tile[DOC_ID].to_numpy()
        left, right = np.nonzero(np.triu(similarities))
        return [ids[left], ids[right], similarities[left, right]]

    return map_tiles(
        members, extract_pairs, "left_id bigint, right_id bigint, jaccard double"
    )


def _compute_similarities(
    tile: pa.RecordBatch, shingle_width: int, threshold: float
) -> np.ndarray:
    """Return the exact Jaccard similarity of assigned pairs that meet ``threshold``, else 0."""
    intersections = arrays.overlaps(*hash_text_shingles(tile[TEXT], shingle_width))
    sizes = intersections.diagonal()
    jaccard = intersections / (sizes[:, None] + sizes - intersections)
    return jaccard * (_deduplicated_pair_mask(tile) & (jaccard >= threshold))


def _deduplicated_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the pairs assigned to this tile that share no earlier bucket."""
    return assigned_pair_mask(tile) & (
        arrays.overlaps(*arrays.flatten_list_array(tile["earlier"])) == 0
    )
