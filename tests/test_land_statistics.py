"""Parcel history, true areas and coverage gaps against plain computations."""

import math
import os

import pytest
from pyspark.sql import functions as F

from parcelgrid import queries as q
from parcelgrid.config import GRID
from parcelgrid.functions import geometry as G
from parcelgrid.operators import layer as L
from parcelgrid.operators import patches
from parcelgrid.operators.patches import coverage_gaps
from tests.compare import rows_of_spark
from tests.test_land_products import flooded


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("start, end, column", [("updated_at", "valid_to", "updated_at"), ("loaded_at", "shown_to", "loaded_at")])
def test_history_rebuilds_any_past_layer(spark, small_dir, start, end, column):
    history = q.parcel_history(spark, small_dir)
    for time in ("2024-06-01", "2025-03-15 12:00:00", "2030-01-01"):
        at = F.lit(time).cast("timestamp")
        then = history.where((F.col(start) <= at) & (F.col(end).isNull() | (F.col(end) > at)))
        known = L.current_versions(q.layer(spark, small_dir).where(F.col(column) <= at))
        assert rows_of_spark(then.select("bsm", "updated_at", "dlbm")) == rows_of_spark(known.select("bsm", "updated_at", "dlbm"))


def zone(south, north):
    """Square metres of one degree of longitude between two parallels, by the closed formula."""
    e = math.sqrt(G.FLATTENING * (2 - G.FLATTENING))
    part = lambda s: s / (1 - e * e * s * s) + math.atanh(e * s) / e
    reach = part(math.sin(math.radians(north))) - part(math.sin(math.radians(south)))
    return math.radians(1) * G.SEMI_MAJOR_AXIS**2 * (1 - e * e) / 2 * reach


def test_surface_area(spark):
    box = lambda x, y, size: [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]
    slope = [[101.0 + i / 50, 39.0 + i / 50] for i in range(51)]
    rings = [
        [box(101.0, 39.0, 1.0)], [box(101.0, -1.0, 2.0)[::-1]], [box(101.0, 39.0, 1.0), box(101.25, 39.25, 0.5)],
        [[[101.0, 39.0], [102.0, 39.0], [102.0, 40.0]]], [[[101.0, 39.0], [102.0, 39.0], *slope[::-1]]],
        [[[101.0, 39.0], [102.0, 39.0]]], [[]],
    ]
    table = spark.createDataFrame([(i, r) for i, r in enumerate(rings)], "i int, rings array<array<array<double>>>")
    area = [r[0] for r in table.orderBy("i").select(G.even_odd_area("rings", G.surface_area)).collect()]
    assert area[:3] == pytest.approx([zone(39, 40), 2 * zone(-1, 1), zone(39, 40) - zone(39.25, 39.75) / 2], rel=1e-10)
    assert area[3] == pytest.approx(area[4], rel=1e-9)
    assert area[5:] == [0, 0]


def plain_gaps(covered, frames):
    size = GRID.cell_size
    framed = set()
    for west, south, east, north in frames:
        for row in range(int((90 - north) / size) - 2, int((90 - south) / size) + 3):
            if south < GRID.y0 - (row + 0.5) * size <= north:
                framed |= {(row, col) for col in range(int((west + 180) / size) - 2, int((east + 180) / size) + 3)
                           if west <= GRID.x0 + (col + 0.5) * size < east}
    open_cells = {at: 0 for at in framed - covered}
    edge = {(r, c) for r, c in open_cells if {(r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)} - framed}
    # Filling the edge cells' own gaps tells which gaps touch the edge.
    touched, left = set(), set(edge)
    while left:
        touched |= left
        left = {near for r, c in left for near in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)) if near in open_cells} - touched
    return sorted((p[0], p[1], *p[3:], p[:2] in touched) for p in flooded(open_cells))


def test_coverage_gaps(spark, small_dir):
    frames = [tuple(r) for r in spark.read.parquet(f"{small_dir}/map_sheets.parquet").select("xmin", "ymin", "xmax", "ymax").collect()]
    covered = {(r.row, r.col) for r in q.rasterize(spark, small_dir).collect()}
    assert sorted(map(tuple, q.coverage_gaps(spark, small_dir).collect())) == plain_gaps(covered, frames)


def test_gaps_of_overlapping_and_distant_frames(spark):
    size, x, y = GRID.cell_size, 101.0, 40.0
    frames = [(x, y, x + 20 * size, y + 20 * size), (x + 10 * size, y + 5 * size, x + 300 * size, y + 30 * size), (x + 1, y, x + 1 + size / 4, y + size / 4)]
    row, col = int((90 - y) / size), int((x + 180) / size)
    covered = {(row - r, col + c) for r in range(-3, 40) for c in range(-3, 310) if not (8 < r < 12 and 12 < c < 18) and not (r > 25 and c > 290)}
    cells = spark.createDataFrame([(*at, 1) for at in covered], "row long, col long, value int")
    table = spark.createDataFrame(frames, "xmin double, ymin double, xmax double, ymax double")
    found = sorted(map(tuple, coverage_gaps(cells, table).collect()))
    assert found == plain_gaps(covered, frames) and {gap[-1] for gap in found} == {True, False}
    assert len(coverage_gaps(cells.limit(0), table.limit(2)).collect()) == 1


def test_gaps_send_no_lists_of_columns_to_every_task(spark, small_dir, monkeypatch, capsys):
    # The table of frames is small enough to broadcast; the columns of all their rows are not.
    monkeypatch.setattr(patches, "land_patches", lambda cells: cells.withColumnRenamed("mark", "marked"))
    q.coverage_gaps(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
