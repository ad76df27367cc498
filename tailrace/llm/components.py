"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, stack, when

from tailrace.llm.joins import skew_aware_join
from tailrace.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its component's minimum as ``root``.

    Self-loops are ignored. The edge count never grows, and the iteration count is O(log^2 n) in
    the component size, regardless of its diameter. Every iteration is materialized.
    """
    node = col("node")
    neighbour = col("other")
    root = col("root")
    edges = edges.filter(col("a") != col("b"))
    both_directions = stack(lit(2), "a", "b", "b", "a").alias("node", "other")
    for is_large_star in cycle((True, False)):
        directed_edges = materialize(edges.select(both_directions).distinct())
        nodes = materialize(
            directed_edges.groupBy("node").agg(
                least(F.min(neighbour), node).alias("root"), count("*").alias("n_rows")
            )
        )
        # Converged: all components are stars once every non-root node has exactly one neighbour.
        if nodes.filter((root < node) & (col("n_rows") > 1)).count() == 0:
            return nodes.select("node", "root")
        # Connect a node's larger neighbours (large-star), or the node and its smaller neighbours
        # (small-star), to the minimum of its neighbourhood.
        edges_with_root = skew_aware_join(
            directed_edges.filter(
                neighbour > node if is_large_star else neighbour < node
            ),
            nodes,
            "node",
        )
        edges = edges_with_root.select(
            when(neighbour == root, node).otherwise(neighbour), root
        ).toDF("a", "b")
