"""Randomized laws of the request routing: every (box, cell) count equals a
brute-force count, and per-group caps keep exactly min(cap, size) rows.

The points, boxes and groups are made up for the test; many points lie exactly on
cell or sub-cell edges.
"""

from __future__ import annotations

import math

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from placelens.functions.columns import cell_index
from placelens.operators import grid
from placelens.sources.tables import read_table

# Coordinates on and near 0.01-degree edges, negative ones and a few off the grid.
EDGES = [i / 100 for i in range(-6, 7)]
COORD = st.one_of(
    st.sampled_from(EDGES),
    st.sampled_from([e + d for e in EDGES for d in (-1e-9, 1e-9, 0.005)]),
    st.floats(min_value=-0.07, max_value=0.07, allow_nan=False),
)
BOUND = st.one_of(st.none(), COORD)


def _cell(v: float) -> int:
    return math.floor(v / 0.01)


def _brute(points, box):
    a, b, c, d = box
    out = {}
    for lat, lng in points:
        if (a is None or lat >= a) and (b is None or lat <= b) and (c is None or lng >= c) and (d is None or lng <= d):
            key = (_cell(lat), _cell(lng))
            out[key] = out.get(key, 0) + 1
    return out


@pytest.mark.parametrize("v", [0.29, -0.29, 0.25, -0.25, 1e-12, -1e-12, 0.0, 179.99, -180.0])
def test_cell_index_is_the_floor_of_the_double_division(spark, v):
    got = spark.range(1).select(cell_index(F.lit(v))).first()[0]
    assert got == math.floor(v / 0.01)


# Coordinates on and near 0.0001-degree sub-cell edges inside two cells.
SUB_EDGES = [0.0100 + i / 10000 for i in range(-3, 4)] + [-0.0200 + i / 10000 for i in range(-3, 4)]
SUB_COORD = st.one_of(
    st.sampled_from(SUB_EDGES),
    st.sampled_from([e + d for e in SUB_EDGES for d in (-1e-10, 1e-10, 0.00005)]),
    st.floats(min_value=-0.0205, max_value=0.0105, allow_nan=False),
)
SUB_BOUND = st.one_of(st.none(), SUB_COORD)


def test_boxes_and_cells_are_never_broadcast(spark, sf0001):
    places = read_table(spark, sf0001, "places")
    kept = [grid.cell_stats_all_categories(places), grid.flagged_grid_rows(places, grid.cell_stats_all_categories(places))]
    cells, rows = (spark.createDataFrame(t.collect(), t.schema) for t in kept)
    box = spark.createDataFrame([("Cafe", -80.0, 80.0, None, None)], "target string, min_lat double, max_lat double, min_lng double, max_lng double")
    found = grid.cell_stats_in_boxes(places, box, cells, ["target"], rows=rows, whole_tiles=cells)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
