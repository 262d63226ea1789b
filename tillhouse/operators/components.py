"""Connected components by randomised contraction.

Implements Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
The number of passes is logarithmic in the component size, even for long chains, and the graph
shrinks with each pass.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup_join

# With a fixed hash order a star graph contracts in two passes; reseeding breaks up long chains.
PASSES_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges (``a``, ``b``) with its component's representative.

    Returns (``node``, ``component``) for every node that has an edge to a different node.
    """
    remaining_edges = materialize(edges.filter(col("a") != col("b")).select("a", "b"))
    contractions = []
    for iteration in count():
        contractions.append(
            materialize(
                _select_representatives(remaining_edges, iteration // PASSES_PER_ORDER)
            )
        )
        remaining_edges = materialize(
            _contract_edges(remaining_edges, contractions[-1])
        )
        if remaining_edges.isEmpty():
            break
    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.toDF("component", "_final")
        joined = lookup_join(contraction, {"component": final_labels}, "left")
        labels = joined.select(
            "node", coalesce("_final", "component").alias("component")
        )
        labels = materialize(labels)
    return labels


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest seeded hash among itself and its neighbours."""
    min_endpoint = least(
        *(
            struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("id"))
            for endpoint in "ab"
        )
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["id"].alias("component"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, then drop self-loops and duplicate edges."""
    relabelled = lookup_join(
        edges,
        {endpoint: representatives.toDF(endpoint, f"_{endpoint}") for endpoint in "ab"},
    )
    cross_edges = relabelled.filter(col("_a") != col("_b"))
    return (
        cross_edges.select(least("_a", "_b"), greatest("_a", "_b"))
        .toDF("a", "b")
        .distinct()
    )
