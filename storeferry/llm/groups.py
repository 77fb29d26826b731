"""Group near-duplicate pairs into connected components, with bounded work per task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeferry.llm.batches import prepare_workers
from storeferry.operators.components import component_roots
from storeferry.operators.joins import skew_join

MAX_EDGES_PER_BATCH = 1_000_000

_EDGE_COLUMNS = ["high", "low"]


class UnionFind:
    """Vectorised union-find over ``range(size)`` that merges whole arrays of edges at a time."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        while True:
            src, dst = self.roots[src], self.roots[dst]
            is_disjoint = src != dst
            if not is_disjoint.any():
                return
            src, dst = src[is_disjoint], dst[is_disjoint]
            np.minimum.at(self.roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to at most one ``node``-to-``root`` edge per node, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    union_find = UnionFind(len(nodes))
    union_find.link(node_indices[: len(src)], node_indices[len(src) :])
    roots = nodes[union_find.roots]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def assign_tiles(part: Column, home_parts: Column, total_parts: Column) -> Column:
    """Explode one part of a large group into its comparison tiles, as ``low`` and ``high`` parts.

    Parts numbered below ``home_parts`` are paired with every part, including themselves; the rest
    are paired only with those. A tile holds two parts, so task size is bounded for any group size.
    """
    paired_parts = F.sequence(
        F.lit(0), F.when(part < home_parts, total_parts).otherwise(home_parts) - 1
    )
    return F.inline(
        F.transform(
            paired_parts,
            lambda other: F.struct(
                F.least(part, other).cast("int").alias("low"),
                F.greatest(part, other).cast("int").alias("high"),
            ),
        )
    )


def with_connected_components(
    nodes_df: DataFrame, links: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Add each node's connected component, along with the component's smallest id and size.

    ``nodes_df`` contains ``node``, plus the ``first_id`` and count (``copies``) of the rows that
    the node represents. ``links`` is a two-column edge list. The added columns are ``group``,
    ``component_id`` and ``component_size``.

    Edges are partitioned by their larger endpoint, so a large component is spread across all tasks.
    Each task contracts its partition with union-find, about ``links_at_once`` edges at a time, and
    a join then repoints every edge to its root's root (pointer jumping). Both steps repeat until
    every component is a star.
    """
    prepare_workers(nodes_df.sparkSession)
    roots_df = component_roots(links, partial(_contract_edges, limit=links_at_once))
    members_df = nodes_df.join(roots_df, "node", "left")
    members_df = members_df.withColumn("group", F.coalesce("root", "node")).drop("root")
    components_df = members_df.groupBy("group").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    return skew_join(members_df, components_df, "group")


def _contract_edges(links: DataFrame, limit: int) -> DataFrame:
    partitioned_df = links.repartition("high").sortWithinPartitions("high")
    return partitioned_df.mapInArrow(
        partial(_contract_partition, limit=limit), "high long, low long"
    ).distinct()


def _contract_partition(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Contract a sorted partition in chunks of about ``limit`` edges.

    A chunk's last node may have more edges in the next chunk, so its edge is carried over.
    """

    def contract(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            np.concatenate([edges[name].to_numpy() for edges in edge_batches])
            for name in _EDGE_COLUMNS
        )
        return spanning_edges(*endpoints).rename_columns(_EDGE_COLUMNS)

    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= limit:
            forest = contract(buffered)
            yield forest[:-1]
            buffered = [forest[-1:]]
    if buffered:
        yield contract(buffered)
