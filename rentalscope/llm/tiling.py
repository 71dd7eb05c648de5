"""Pairwise comparison of documents in arbitrarily large buckets, using tiles of bounded size.

Each bucket, keyed by the ``path`` column, is split into blocks called sides (usually just one). A
tile compares one side with itself or with another side. Document pairs are only materialized as
matrix cells within a task.

Members of the same ``clique`` do not need to be compared. The largest clique in a bucket (the core)
gets dedicated sides that are never paired with each other, so its cost is linear in its size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope.llm import arrays
from rentalscope.llm.corpus import DOC_ID, TEXT, arrow_schema
from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import get_shuffle_partitions

# Approximate limit on shingles per side, regardless of document length.
_SIDE_SHINGLES = 500_000


def count_tile_sides(members: Column, shingles: Column, side_size: int) -> Column:
    """Return the number of sides for ``members`` documents, at about ``side_size`` per side."""
    return F.least(
        F.ceil(F.greatest(members / side_size, shingles / _SIDE_SHINGLES)), members
    )


def with_tile_layout(members: DataFrame, side_size: int, scratch_dir: str) -> DataFrame:
    """Add the columns ``deal`` requires to rows of ``path``, ``doc_id``, ``size`` and ``clique``.

    Adds the per-bucket ``sides`` and ``core_sides`` counts and a per-row ``in_core`` flag. A null
    clique means the row is in no clique. Buckets that are a single clique need no tiles and are
    dropped.
    """
    clique_stats = members.groupBy("path", "clique").agg(
        F.count("*").alias("n"), F.sum("size").alias("shingles")
    )
    largest = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("n", "shingles", "clique"))
    )
    n, shingles = F.sum("n"), F.sum("shingles")
    core = F.when(
        (count_tile_sides(n, shingles, side_size) > 1) | (largest["n"] == n), largest
    )
    core_n = F.zeroifnull(core["n"])
    core_shingles = F.zeroifnull(core["shingles"])
    layouts = clique_stats.groupBy("path").agg(
        n.alias("n"),
        core["clique"].alias("core"),
        count_tile_sides(n - core_n, shingles - core_shingles, side_size).alias(
            "sides"
        ),
        count_tile_sides(core_n, core_shingles, side_size).alias("core_sides"),
    )
    lookup = Lookup(
        layouts, ["path"], ["core", "sides", "core_sides"], "n", scratch_dir
    )
    in_core = F.coalesce(F.col("clique") == F.col("core"), F.lit(False))
    with_layout = lookup.attach(members, DOC_ID).withColumn("in_core", in_core)
    return with_layout.filter("sides > 0").drop("core")


def deal(members: DataFrame) -> DataFrame:
    """Explode each member into one row per tile, adding the ``tile`` and its ``side`` in it."""
    sides, core_sides, in_core = map(F.col, ("sides", "core_sides", "in_core"))
    row_hash = F.xxhash64("path", DOC_ID)
    own_side = F.when(in_core, sides + F.pmod(row_hash, core_sides)).otherwise(
        F.pmod(row_hash, sides)
    )
    num_tiles = F.when(in_core, sides).otherwise(sides + core_sides)
    other_side = F.col("other")
    exploded = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    tile_columns = {
        "tile": F.least(own_side, other_side) * (sides + core_sides)
        + F.greatest(own_side, other_side),
        "side": F.signum(own_side - other_side).cast("tinyint"),
    }
    return exploded.withColumns(tile_columns).drop(
        "other", "sides", "core_sides", "in_core"
    )


def assigned_pair_mask(tile: pa.RecordBatch) -> np.ndarray:
    """Return a mask of pairs that share no clique and are compared in no other tile of the bucket."""
    side = tile["side"].to_numpy()
    clique = tile["clique"].fill_null(0).to_numpy()
    has_clique = tile["clique"].is_valid().to_numpy(zero_copy_only=False)
    same_clique = (clique[:, None] == clique) & has_clique[:, None] & has_clique
    return (side[:, None] + side == 0) & ~same_clique & ~np.eye(len(side), dtype=bool)


def map_tiles(members: DataFrame, kernel: Callable, schema: str) -> DataFrame:
    """Apply ``kernel`` to each tile and return its output. ``members`` must include the text."""
    output_schema = arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in iter_tile_batches(batches):
            results = (kernel(rows.slice(start, size)) for start, size in bounds)
            yield pa.concat_batches(
                [pa.record_batch(result, schema=output_schema) for result in results]
            )

    return partition_by_tile(
        members.withColumn(TEXT, F.make_valid_utf8(TEXT))
    ).mapInArrow(apply_kernel, schema)


def partition_by_tile(members: DataFrame) -> DataFrame:
    """Repartition and sort ``members`` so that each tile's rows are contiguous and ordered by id."""
    partitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), "path", "tile"
    )
    return partitioned.sortWithinPartitions("path", "tile", DOC_ID)


def iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with its tiles' (start, size)."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch]) if pending else batch
        starts, sizes = arrays.runs(rows["path"].to_numpy(), rows["tile"].to_numpy())
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), list(
                zip(starts[:-1], sizes[:-1], strict=True)
            )
        pending = [rows.slice(start) for start in starts[-1:]]
    for rows in pending:
        yield rows, [(0, len(rows))]
