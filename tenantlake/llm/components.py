"""Distributed connected components that never hold a node's adjacency list in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tenantlake.llm.frames import stage


def connected_components(
    edges: DataFrame, initial_roots: DataFrame | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``a`` and ``b``. ``initial_roots`` is a previous result to extend.
    Each iteration links every node to its smallest neighbour and contracts the resulting trees, so
    the number of iterations is logarithmic, and each has fewer edges than the previous one.
    """
    roots = initial_roots
    edges = _contract_edges(edges, initial_roots)
    while not edges.isEmpty():
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
        forest = _compress_paths(stage(parents, "parents"))
        edges = _contract_edges(edges, forest)
        if roots is not None:
            forest = stage(
                relabel_with_roots(roots, "root", forest).unionByName(forest), "roots"
            )
        roots = forest
    return edges.toDF("node", "root") if roots is None else roots


def relabel_with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Replace each node in the column ``node_col`` with its root."""
    lookup = roots.select(col("node").alias(node_col), col("root").alias("new_label"))
    joined = df.join(lookup, node_col, "left")
    return joined.withColumn(node_col, coalesce("new_label", node_col)).select(
        *df.columns
    )


def _contract_edges(edges: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Return the distinct edges between trees, directed from the larger root to the smaller."""
    if roots is not None:
        edges = relabel_with_roots(relabel_with_roots(edges, "a", roots), "b", roots)
    directed = edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    return stage(directed.filter("a != b").distinct(), "edges")


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Link every node to its root by pointer jumping, halving the tree depth per iteration."""
    while True:
        compressed = relabel_with_roots(
            forest.withColumn("parent", col("root")), "root", forest
        )
        compressed = stage(compressed, "parents")
        forest = compressed.select("node", "root")
        if compressed.filter("root != parent").isEmpty():
            return forest
