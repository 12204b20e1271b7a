"""Connected components of a graph of any size, by alternating large-star and small-star passes.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
needs a logarithmic number of passes in practice, and no pass increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, when

from coppice.operators.relational import join_lookup
from coppice.sources.folders import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, root` rows that map each node to the minimum node of its component.

    Input edges are `node, root` with `root <= node`. The minimum node itself has no output row.
    """
    edges = checkpoint(edges.select("node", "root").filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        stack(lit(2), "node", "root", "root", "node").alias("centre", "other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrize_edges(edges).groupBy("centre")
    degrees = by_node.agg(F.min("other").alias("least"), count("*").alias("degree"))
    return degrees.filter("least < centre and degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("root").alias("least")
    )
    joined = join_lookup(
        edges.withColumnRenamed("root", "via"), min_neighbours, ["via"]
    )
    return joined.select("node", coalesce("least", "via").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, min_neighbours, ["node"])
    return joined.select(node.alias("node"), col("least").alias("root")).distinct()
