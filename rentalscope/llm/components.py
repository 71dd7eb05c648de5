"""Connected components by star contraction (Kiveris et al., 2014), computed entirely in Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalscope.operators.lookup import Lookup
from rentalscope.runtime import checkpoint_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node, where root is its component's smallest id.

    ``edges`` has two id columns and is treated as undirected. Each iteration reconnects a node's
    smaller neighbours to its smallest one, then shortcuts every edge by one hop (pointer jumping).
    At convergence, every component is a star.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = edges.filter("node != root")
    while True:
        edges_by_endpoint = edges.select(
            F.explode(F.array("node", "root")).alias("at"), "root"
        )
        neighbourhoods = edges_by_endpoint.groupBy("at").agg(
            F.min("root").alias("least"), F.count("*").alias("degree")
        )
        min_neighbour_lookup = Lookup(
            neighbourhoods, ["at"], ["least"], weight="degree"
        )

        needs_rewiring = F.col("root") != F.col("least")
        rewired_edges = min_neighbour_lookup.attach(
            edges.withColumn("at", F.col("node")), "root"
        ).select(
            F.when(needs_rewiring, F.col("root"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.col("least").alias("at"),
            F.xxhash64("node", "root").alias("edge"),
            needs_rewiring.alias("moved"),
        )
        shortcut_edges = min_neighbour_lookup.attach(rewired_edges, "edge").groupBy(
            "node", F.col("least").alias("root")
        )
        has_changed = F.bool_or(F.col("moved") | (F.col("least") != F.col("at"))).alias(
            "moved"
        )
        edges, metrics = checkpoint_with_metrics(
            shortcut_edges.agg(has_changed), moves=F.count_if("moved")
        )
        edges = edges.drop("moved")
        if not metrics["moves"]:
            return edges
