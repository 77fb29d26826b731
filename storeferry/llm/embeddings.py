"""Find near-duplicate embeddings with an exact metric range join.

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each vector's home cell
is the Voronoi cell of its nearest pivot. By the triangle inequality, it can have a neighbour in
another cell only if that cell's pivot is at most two radii further away than its own and the
boundary between the cells is within one radius. Only then is it replicated to that cell. Each
cell is joined independently.

Pruning efficiency depends on the data. Uniformly distributed high-dimensional vectors lie near
most boundaries, in which case any exact method must compare most pairs. To keep the shuffle small
even then, cells are grouped into blocks, and a vector is sent once per block rather than per cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeferry.llm.batches import prepare_workers
from storeferry.llm.frames import hash_sample
from storeferry.llm.groups import UnionFind, assign_tiles, with_connected_components
from storeferry.operators.joins import skew_join
from storeferry.schemas import LONG, make_schema
from storeferry.sources.files import Snapshot

_BLOCK_KEYS = ["label", "length", "block"]
_ASSIGNMENT_TYPE = make_schema(block=LONG, home=LONG, visits=LONG)
_CELLS_PER_BLOCK = 12
# Size each part to hold more cells than an average block, so that few blocks need splitting.
_CELLS_PER_PART = 16
_VALUES_PER_PART = 1 << 22
_ROWS_PER_BATCH = 256
# Floating-point error may add extra replicas but must never drop a required one.
_TOLERANCE = 1e-6


def embedding_groups(
    vectors_df: DataFrame,
    cosine: float = 0.93,
    cell_size: int = 512,
    max_pivots: int = 4096,
) -> DataFrame:
    """Cluster vectors within each ``label``, linking pairs with similarity of at least ``cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows directly
    linked), ``component_id`` (the smallest id in the connected component) and ``kept``. A row has
    no links if its label is null or its ``embedding`` is null, zero, or contains a null or
    non-finite value. Vectors of different lengths are never linked. Identical vectors, including
    duplicate rows, are deduplicated before the join and count as linked to each other. A row with
    a null id is grouped but never kept. Other columns are ignored.

    Each label gets one pivot per ``cell_size`` vectors, up to ``max_pivots``. Oversized blocks
    of cells are split into tiles of bounded size, so these limits do not affect the result.
    """
    if not -1 <= cosine < 1:
        raise ValueError("the cosine must be at least -1 and below 1")
    prepare_workers(vectors_df.sparkSession)
    df = vectors_df.select("vec_id", "label", "embedding")
    # Shuffle single-precision vectors as is, and upcast them only to compute distances.
    if dict(df.dtypes)["embedding"] != "array<float>":
        df = df.withColumn("embedding", F.col("embedding").cast("array<double>"))
    is_finite = F.expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    # xxhash64 skips nulls, so without the flag an invalid vector could collide with a valid one.
    hashes = [
        F.xxhash64(F.lit(seed), "label", "embedding").alias(f"h{seed}")
        for seed in (0, 1)
    ]
    df = df.withColumn("identity", F.struct(*hashes, is_valid.alias("usable")))

    distinct_df = df.where(is_valid).groupBy("identity", "label", "embedding")
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct_df = distinct_df.withColumn("node", F.monotonically_increasing_id())
    nodes_df = Snapshot(
        distinct_df.withColumn("length", F.size("embedding")), "vectors"
    ).rows

    with _build_cell_members(
        nodes_df, math.sqrt(2 - 2 * cosine), cell_size, max_pivots
    ) as members:
        matches_df = Snapshot(
            _join_cells(members.rows, cosine, cell_size), "neighbours"
        ).rows
    edges_df = matches_df.where("node <> root").select("node", "root")
    degrees_df = matches_df.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    components_df = with_connected_components(
        nodes_df.select("identity", "node", "first_id", "copies"), edges_df
    )
    components_df = components_df.join(degrees_df, "node", "left")
    joined_df = skew_join(
        df.select("vec_id", "identity"), components_df, "identity", "left"
    )

    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return joined_df.select(
        "vec_id",
        (F.zeroifnull("neighbours") + F.zeroifnull(F.col("copies") - 1)).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def _build_cell_members(
    nodes_df: DataFrame, radius: float, cell_size: int, max_pivots: int
) -> Snapshot:
    num_cells = F.least(F.ceil(F.col("count") / cell_size), F.lit(max_pivots))
    sizes_df = (
        nodes_df.groupBy("label", "length").count().withColumn("cells", num_cells)
    )
    with Snapshot(sizes_df, "cell-counts") as counts:
        max_cells, num_nodes = (
            counts.rows.agg(F.max("cells"), F.sum("count")).fillna(0).first()
        )
        sample = (
            hash_sample(nodes_df, max_cells, num_nodes, "identity")
            .select("embedding")
            .toArrow()
        )
        pivots = [np.asarray(pivot.values, np.float64) for pivot in sample["embedding"]]
        df = nodes_df.join(counts.lookup(), ["label", "length"])
        df = df.select("label", "length", "node", "copies", "embedding", "cells")
        schema = StructType([*df.drop("cells").schema, *_ASSIGNMENT_TYPE])
        assign = partial(_assign_batches, pivots=pivots, radius=radius + _TOLERANCE)
        return Snapshot(df.mapInArrow(assign, schema), "cells")


def _assign_batches(
    batches: Iterable[pa.RecordBatch], pivots: list[np.ndarray], radius: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_keys = np.stack(
            [batch["length"].to_numpy(), batch["cells"].to_numpy()], axis=1
        )
        for dim, num_cells in np.unique(group_keys, axis=0):
            group = batch.filter(
                (group_keys == (dim, num_cells)).all(axis=1)
            ).drop_columns("cells")
            centres = _l2_normalise(
                np.stack([np.resize(pivot, dim) for pivot in pivots[:num_cells]])
            )
            for start in range(0, len(group), _ROWS_PER_BATCH):
                chunk = group.slice(start, _ROWS_PER_BATCH)
                rows, *assignment_cols = pack_cells_into_blocks(
                    *assign_cells(_l2_normalise(_to_matrix(chunk)), centres, radius)
                )
                names = chunk.schema.names + _ASSIGNMENT_TYPE.names
                yield pa.record_batch(
                    [*chunk.take(rows).columns, *assignment_cols], names
                )


def assign_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Assign points to home and replica cells; return row indices, cell ids and a home-cell mask.

    Points are replicated only to cells with higher ids, so a pair is compared in exactly one cell.
    """
    sq_dists = _squared_distances(points, pivots)
    home_cells = sq_dists.argmin(axis=1)[:, None]
    home_sq_dists = np.take_along_axis(sq_dists, home_cells, axis=1)
    cell_ids = np.arange(len(pivots))
    pivot_dists = np.sqrt(_squared_distances(pivots[home_cells[:, 0]], pivots))
    near_pivot = np.sqrt(sq_dists) <= np.sqrt(home_sq_dists) + 2 * radius
    near_boundary = sq_dists - home_sq_dists <= 2 * radius * pivot_dists + _TOLERANCE
    rows, cells = np.nonzero(
        (cell_ids == home_cells) | (cell_ids > home_cells) & near_pivot & near_boundary
    )
    return rows, cells, cells == home_cells[rows, 0]


def pack_cells_into_blocks(
    rows: np.ndarray, cells: np.ndarray, is_home: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group ``assign_cells`` output by row and block, with bitmasks of home and replica cells."""
    blocks, bit_positions = np.divmod(cells, _CELLS_PER_BLOCK)
    starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(blocks, prepend=-1))
    home_masks, replica_masks = (
        np.add.reduceat(flags << bit_positions, starts) for flags in (is_home, ~is_home)
    )
    return rows[starts], blocks[starts], home_masks, replica_masks


def _join_cells(members_df: DataFrame, cosine: float, cell_size: int) -> DataFrame:
    """Return each linked node's neighbour count and local component ``root`` for every tile."""
    is_home = F.col("home") > 0
    home_parts = F.col("host_parts")
    replica_parts = F.col("guest_parts")
    part_size = F.least(
        F.lit(cell_size * _CELLS_PER_PART), _VALUES_PER_PART / F.col("length")
    )
    part_counts_df = members_df.groupBy(*_BLOCK_KEYS).agg(
        F.ceil(F.count_if(is_home) / part_size).alias("host_parts"),
        F.ceil(F.count_if(~is_home) / part_size).alias("guest_parts"),
    )
    node_hash = F.xxhash64("node")
    part = F.when(is_home, F.pmod(node_hash, home_parts)).otherwise(
        home_parts + F.pmod(node_hash, replica_parts)
    )
    parts_df = skew_join(
        members_df, part_counts_df.where(home_parts > 0), _BLOCK_KEYS
    ).withColumn("part", part)
    tiled_df = parts_df.select(
        *members_df.columns,
        "part",
        assign_tiles(F.col("part"), home_parts, home_parts + replica_parts),
    )
    return tiled_df.groupBy(*_BLOCK_KEYS, "low", "high").applyInArrow(
        lambda tile: _join_tile(tile, cosine), "node long, neighbours long, root long"
    )


def _join_tile(tile: pa.Table, cosine: float) -> pa.Table:
    points = _l2_normalise(_to_matrix(tile.combine_chunks().to_batches()[0]))
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    union_find = UnionFind(len(nodes))
    neighbour_counts = np.zeros_like(copies)
    for left_rows, right_rows in _iter_comparison_sets(tile):
        right_matrix = points[right_rows].T
        for start in range(0, len(left_rows), _ROWS_PER_BATCH):
            left_chunk = left_rows[start : start + _ROWS_PER_BATCH]
            is_match = points[left_chunk] @ right_matrix >= cosine
            if left_rows is right_rows:
                is_match &= left_chunk[:, None] < right_rows
            rows, columns = np.unravel_index(np.flatnonzero(is_match), is_match.shape)
            np.add.at(neighbour_counts, left_chunk[rows], copies[right_rows[columns]])
            np.add.at(neighbour_counts, right_rows[columns], copies[left_chunk[rows]])
            union_find.link(left_chunk[rows], right_rows[columns])
    result = pa.table(
        {"node": nodes, "neighbours": neighbour_counts, "root": nodes[union_find.roots]}
    )
    return result.filter(neighbour_counts > 0)


def _iter_comparison_sets(tile: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cell's row sets to compare across a tile's parts, except replica-replica pairs."""
    home_masks, replica_masks, parts = (
        tile[name].to_numpy() for name in ("home", "visits", "part")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    for cell_bit in np.unique(home_masks[home_masks > 0]):
        home_rows, replica_rows = (
            {
                part: np.flatnonzero((masks & cell_bit > 0) & (parts == part))
                for part in (low, high)
            }
            for masks in (home_masks, replica_masks)
        )
        pairs = [
            (home_rows[low], home_rows[high]),
            (home_rows[low], replica_rows[high]),
        ]
        if low != high:
            pairs.append((home_rows[high], replica_rows[low]))
        yield from (pair for pair in pairs if all(map(len, pair)))


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch["embedding"].flatten(), np.float64).reshape(len(batch), -1)


def _l2_normalise(points: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, dividing by the largest magnitude first to avoid overflow."""
    points = points / np.abs(points).max(axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True).clip(
        np.finfo(float).tiny
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    ).clip(0)
