"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
never increases the edge count, halves chain lengths per iteration, and builds no adjacency lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeferry.operators.joins import skew_join
from storeferry.sources.files import Snapshot


def component_roots(
    edges: DataFrame, contract: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest id in its component.

    Root nodes are omitted from the result. Each iteration is checkpointed to truncate lineage.
    ``contract`` is an optional, stronger contraction step, applied first and in place of
    small-star. It must map ``high``-to-``low`` edges to distinct edges with the same connectivity.
    """
    src, dst = edges.columns
    links = (
        edges.where(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    graph = Snapshot(contract(links) if contract else links, "links")
    small_star = contract or _small_star
    while not _is_star_forest(graph.rows):
        with graph as previous:
            graph = Snapshot(small_star(_large_star(previous.rows)), "links")
    return graph.rows.selectExpr("high AS node", "low AS root")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy(F.col("high").alias("via")).agg(
        F.min("low").alias("smallest")
    )
    joined = skew_join(links, min_neighbours, F.col("low") == F.col("via"), "left")
    return joined.selectExpr("high", "coalesce(smallest, low) AS low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = skew_join(links, min_neighbours, "high")
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = links.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("points").alias("points")
    )
    return nodes.where("points AND links > 1").isEmpty()
