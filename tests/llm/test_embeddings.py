import math
from collections import Counter

import numpy as np
import pytest

from storeferry.llm.embeddings import (
    pack_cells_into_blocks,
    assign_cells,
    embedding_groups,
)
from tests.builders import rows_of
from tests.llm.corpora import with_conflicting_columns, find_component_min_ids, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def are_near_duplicates(left, right):
    (_, a, left_label), (_, b, right_label) = left, right
    if (
        left_label is None
        or left_label != right_label
        or not a
        or not b
        or len(a) != len(b)
    ):
        return False
    is_valid = (
        all(x is not None and math.isfinite(x) for x in a + b) and any(a) and any(b)
    )
    return is_valid and math.sumprod(a, b) / math.hypot(*a) / math.hypot(*b) >= 0.93


@pytest.mark.parametrize(("cell_size", "max_pivots"), [(12, 100), (25, 2), (2, 30)])
def test_link_counts_and_components_match_brute_force(spark, cell_size, max_pivots):
    rng = np.random.default_rng(6)
    points = [
        *rng.normal(size=(220, 5)).tolist(),
        *rng.normal(1, 0.2, (110, 5)).tolist(),
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 5,
        [0.0] * 5,
        [1.0] * 4,
        [2.0] * 4,
        *[[1.0] * 5] * 4,
    ]
    edge_cases += [[1.0] * 4 + [invalid] for invalid in (None, math.nan, math.inf)] * 2
    rows = [(n, point, n % 2) for n, point in enumerate(points)]
    rows += [(1000 + n, point, 0) for n, point in enumerate(edge_cases)]
    rows += [
        rows[0],
        (None, points[1], 1),
        (-1, points[2], None),
        (-2, points[2], None),
    ]

    adjacency = [
        [n != m and are_near_duplicates(a, b) for m, b in enumerate(rows)]
        for n, a in enumerate(rows)
    ]
    ids = [row[0] for row in rows]
    component_ids = find_component_min_ids(ids, lambda n, m: adjacency[n][m])
    expected = [
        (n, sum(links), min_id, n == min_id)
        for n, links, min_id in zip(ids, adjacency, component_ids)
    ]
    result = embedding_groups(
        with_conflicting_columns(table(spark, SCHEMA, rows)),
        0.93,
        cell_size,
        max_pivots,
    )
    assert Counter(rows_of(result)) == Counter(expected)


def test_replicates_only_points_near_cell_boundary():
    angles = np.radians([0, 40, 90, 180])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    rows, cells, is_primary = assign_cells(points, points[[0, 2, 3]], radius=0.2)
    assert (
        list(zip(rows[~is_primary], cells[~is_primary])) == [(1, 1)]
        and is_primary.sum() == 4
    )


def test_packs_cells_into_one_row_per_vector_and_block():
    rows = np.array([0, 0, 0, 0, 1])
    cells = np.array([1, 2, 5, 12, 13])
    result = pack_cells_into_blocks(
        rows, cells, np.array([True, False, False, False, True])
    )
    assert list(zip(*result)) == [
        (0, 0, 0b10, 0b100100),
        (0, 1, 0, 0b1),
        (1, 1, 0b10, 0),
    ]


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    boundary = np.float32(math.sqrt(1 / 0.93**2 - 1))
    adjacent = [
        np.nextafter(boundary, np.float32(direction)).item() for direction in (0, 1)
    ]
    rows = [(0, [1.0, 0.0], 0), (1, [1.0, adjacent[0]], 0), (2, [1.0, -adjacent[1]], 0)]
    result = embedding_groups(table(spark, SCHEMA.replace("double", "float"), rows))
    assert rows_of(result, "vec_id", "n_links", "component_id") == [
        (0, 1, 0),
        (1, 1, 0),
        (2, 0, 2),
    ]
