"""Union-find on a table of parent pointers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillhouse.llm.corpus import materialize_iteration
from tillhouse.operators.joins import lookup_join


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the connected components of the undirected edges (``a``, ``b``).

    Returns (``node``, ``root``) for every non-root node, where the root is the smallest node in
    the component. Nodes may be of any orderable type.

    Each edge starts as a pointer from its larger endpoint to its smaller one. In each iteration a
    node unions all its parents under the smallest and repoints to its grandparent (path halving).
    The table never grows, and iteration stops when all trees are flat.
    """
    forest = _build_parent_pointers(edges, col("a"), col("b"))
    while not _is_flat(forest):
        min_parents = forest.groupBy("node").agg(F.min("parent"))
        lookups = {
            "node": min_parents.toDF("node", "lowest"),
            "parent": min_parents.toDF("parent", "above"),
        }
        node_to_link = when(col("parent") == col("lowest"), col("node")).otherwise(
            col("lowest")
        )
        forest = _build_parent_pointers(
            lookup_join(forest, lookups, "left"),
            node_to_link,
            coalesce("above", "parent"),
        )
    return forest.toDF("node", "root")


def with_roots(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of the node in ``node_col``. An isolated node is its own root."""
    joined = lookup_join(df, {node_col: roots.toDF(node_col, "root")}, "left")
    return joined.withColumn("root", coalesce("root", node_col))


def _build_parent_pointers(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    pointers = edges.filter(src != dst).select(greatest(src, dst), least(src, dst))
    return materialize_iteration(pointers.toDF("node", "parent").distinct())


def _is_flat(forest: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = forest.select(posexplode(array("node", "parent")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("uses")
    )
    return degrees.filter("side = 0 AND uses > 1").isEmpty()
