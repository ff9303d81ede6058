"""Scanline rasterization against a brute-force test of every cell centre."""

import numpy as np
import pytest
from pyspark.sql import types as T

from parcelgrid import config
from parcelgrid.config import Grid, task_count
from parcelgrid.operators import mosaic
from parcelgrid.operators.rasterize import rasterize

# A unit grid with its origin at (0, 20): cell (row, col) has centre (col + 0.5, 19.5 - row).
UNIT = Grid(x0=0.0, y0=20.0, cell_size=1.0, srid=4610)

SCHEMA = T.StructType([
    T.StructField("bsm", T.LongType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("sheet_id", T.LongType()),
    T.StructField("rings", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
])


def _box(x0, y0, x1, y1, clockwise=False):
    pts = [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    return pts[::-1] if clockwise else pts


# Built rows: overlaps, a hole, a triangle, a shared edge on the cell centres,
# an unclosed ring, a flat (degenerate) ring and an empty ring list.
ROWS = [
    (1, 11, 1, [_box(0.2, 0.3, 6.7, 5.9)]),
    (2, 22, 1, [_box(4.1, 2.2, 9.8, 8.6, clockwise=True)]),            # overlaps 1, wins (higher id)
    (3, 33, 1, [_box(10.3, 0.4, 17.6, 7.7), _box(12.2, 2.1, 15.4, 5.3)]),  # shell with a hole
    (4, 44, 2, [[[1.3, 10.2], [8.9, 11.1], [3.7, 18.8], [1.3, 10.2]]]),  # triangle
    (5, 55, 2, [_box(10.1, 10.2, 12.5, 14.9)]),                        # right edge on centres x = 12.5
    (6, 66, 2, [_box(12.5, 10.2, 15.3, 14.9)]),                        # left edge on the same line
    (7, 77, 2, [[[16.2, 10.4], [19.1, 10.4], [19.1, 13.8], [16.2, 13.8]]]),  # unclosed ring
    (8, 88, 1, [[[0.5, 19.0], [5.5, 19.0], [9.5, 19.0]]]),             # flat ring: no cells
    (9, 99, 1, []),
]


def _brute(rows, by_sheet=False):
    """Cells whose centre is inside an odd number of a feature's rings; highest id wins."""
    best = {}
    for bsm, value, sheet, rings in rows:
        for row in range(20):
            for col in range(20):
                px, py = col + 0.5, 19.5 - row
                inside = False
                for ring in rings:
                    pts = ring[:-1] if len(ring) > 1 and ring[0] == ring[-1] else ring
                    for i in range(len(pts)):
                        (x1, y1), (x2, y2) = pts[i], pts[(i + 1) % len(pts)]
                        if (y1 > py) != (y2 > py):
                            xc = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                            if px < xc:
                                inside = not inside
                if inside:
                    key = (sheet if by_sheet else 0, row, col)
                    if key not in best or bsm > best[key][0]:
                        best[key] = (bsm, value)
    return {k: v[1] for k, v in best.items()}


@pytest.fixture(scope="module")
def features(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_cells_match_brute_force(features):
    got = {(r.raster_id, r.row, r.col): r.value for r in rasterize(features, UNIT).collect()}
    assert got == _brute(ROWS)


def test_cells_per_raster_match_brute_force(features):
    got = {(r.raster_id, r.row, r.col): r.value for r in rasterize(features, UNIT, by="sheet_id").collect()}
    assert got == _brute(ROWS, by_sheet=True)


def test_shared_edge_leaves_no_gap_and_no_overlap(features):
    cells = rasterize(features.where("bsm in (5, 6)"), UNIT).collect()
    cover = {}
    for r in cells:
        cover.setdefault((r.row, r.col), set()).add(r.winner)
    # Each row of the strip 10.1..15.3 between y 10.2 and 14.9 is covered without gaps.
    rows = {k[0] for k in cover}
    for row in rows:
        cols = sorted(c for (rr, c) in cover if rr == row)
        assert cols == list(range(10, 15))
    assert all(len(w) == 1 for w in cover.values())
    assert {c for (_, c), w in cover.items() if w == {5}} == {10, 11}


def test_holes_fill_mode_covers_the_hole(features):
    kept = rasterize(features.where("bsm = 3"), UNIT).count()
    filled = rasterize(features.where("bsm = 3"), UNIT, holes="fill").count()
    assert filled - kept == len([1 for r in range(20) for c in range(20)
                                 if 12.2 < c + 0.5 < 15.4 and 2.1 < 19.5 - r < 5.3])


def test_wide_parcel_is_cut_into_column_blocks(spark):
    # One parcel 1000 cells wide spans several 256-column blocks; every cell appears once.
    wide = spark.createDataFrame([(1, 5, 1, [_box(0.1, 0.2, 1000.4, 2.9)])], SCHEMA)
    grid = Grid(x0=0.0, y0=3.0, cell_size=1.0, srid=4610)
    cells = rasterize(wide, grid)
    assert cells.select("blk").distinct().count() == 4
    assert cells.count() == cells.select("row", "col").distinct().count() == 3 * 1000


def test_cells_are_grouped_by_as_many_tasks_as_the_session_asks_for(spark, features, tmp_path):
    # Few bytes of spans or stored cells hold many cells, so their tasks must not be put together.
    cells = rasterize(features, UNIT, by="sheet_id")
    cells.drop("blk").coalesce(1).write.parquet(str(tmp_path / "cells"))
    stored = spark.read.parquet(str(tmp_path / "cells"))
    for made in (cells, mosaic.flatten(cells), mosaic.flatten(stored)):
        assert made.rdd.getNumPartitions() == task_count(spark) >= 8


def test_tasks_grow_with_the_stored_input(spark, features, tmp_path, monkeypatch):
    features.coalesce(1).write.parquet(str(tmp_path / "more features"))
    stored = spark.read.parquet(str(tmp_path / "more features"))
    usual = rasterize(stored, UNIT)
    monkeypatch.setattr(config, "TASK_BYTES", 20)
    spread = rasterize(stored, UNIT)
    assert spread.rdd.getNumPartitions() > usual.rdd.getNumPartitions() == task_count(spark)
    assert sorted(spread.collect()) == sorted(usual.collect())


def test_overviews_are_counted_in_as_many_tasks_as_their_cells_need(spark, tmp_path, monkeypatch):
    grid = spark.range(40 * 600).selectExpr("id DIV 600 AS row", "id % 600 AS col", "CAST(id % 7 AS INT) AS value")
    grid.coalesce(1).write.parquet(str(tmp_path / "cells"))
    stored = spark.read.parquet(str(tmp_path / "cells"))
    usual = mosaic.overviews(stored)
    monkeypatch.setattr(config, "TASK_BYTES", 200)
    spread = mosaic.overviews(stored)
    assert spread.rdd.getNumPartitions() > usual.rdd.getNumPartitions() == task_count(spark)
    assert sorted(spread.collect()) == sorted(usual.collect())
    # Each block of the levels once, though a level's blocks lie in many tasks.
    assert spread.groupBy("level").count().orderBy("level").collect() == [(1, 20 * 300), (2, 10 * 150), (3, 5 * 75)]
