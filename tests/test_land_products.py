"""Patches, image tiles, mended rings and land change against plain counts."""

import os
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelgrid import queries as q
from parcelgrid.config import GRID, SCHEME
from parcelgrid.operators.patches import land_patches
from parcelgrid.operators.rasterize import rasterize
from parcelgrid.plans import image_job
from parcelgrid.sources.png import encode_png
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def flooded(cells):
    """Patches found by filling them cell by cell."""
    left, found = dict(cells), []
    for first in sorted(cells):
        if first not in left:
            continue
        value, patch, edge = left.pop(first), [first], [first]
        while edge:
            r, c = edge.pop()
            for near in ((r + 1, c), (r - 1, c), (r, c + 1), (r, c - 1)):
                if left.get(near) == value:
                    del left[near]
                    patch.append(near)
                    edge.append(near)
        rows, cols = zip(*patch)
        found.append((*first, value, len(patch), max(rows), min(cols), max(cols)))
    return sorted(found)


def test_patches_match_a_flood_fill(spark):
    rng = np.random.default_rng(2)
    cells = {(1000 + r, 2000 + c): int(v) for (r, c), v in np.ndenumerate(rng.integers(1, 4, (60, 600))) if rng.random() < 0.9}
    # A spiral of one value that winds through many blocks.
    r, c, length, step = 3000, 3000, 700, (0, 1)
    while length > 0:
        for _ in range(length):
            cells[r, c] = 9
            r, c = r + step[0], c + step[1]
        step, length = (step[1], -step[0]), length - 25
    table = spark.createDataFrame([(*at, v) for at, v in cells.items()], "row long, col long, value int")
    found = sorted(map(tuple, land_patches(table).collect()))
    assert found == flooded(cells) and sum(p[2] == 9 for p in found) == 1
    assert land_patches(table.limit(0)).count() == 0


def test_patches_of_the_mosaic_cover_its_cells(spark, small_dir):
    cells = {(r.row, r.col): r.value for r in q.flatten_mosaic(spark, small_dir).collect()}
    assert sorted(map(tuple, q.land_patches(spark, small_dir).collect())) == flooded(cells)


def decoded_png(path):
    """``0xRRGGBB`` pixels of an image that ``encode_png`` wrote; -1 where clear."""
    with open(path, "rb") as f:
        data = f.read()
    chunks, at = {}, 8
    while at < len(data):
        size, kind = struct.unpack(">I4s", data[at:at + 8])
        chunks[kind] = data[at + 8:at + 8 + size]
        assert zlib.crc32(data[at + 4:at + 8 + size]) == struct.unpack(">I", data[at + 8 + size:at + 12 + size])[0]
        at += 12 + size
    width, height, _, kind = struct.unpack(">2I2B", chunks[b"IHDR"][:10])
    lines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(height, -1)[:, 1:]
    if kind == 3:
        table = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
        lines = np.column_stack([table, np.frombuffer(chunks[b"tRNS"], np.uint8)])[lines]
    rgba = lines.reshape(height, width, 4).astype(int)
    return np.where(rgba[..., 3] == 0, -1, rgba[..., 0] << 16 | rgba[..., 1] << 8 | rgba[..., 2])


def test_png_round_trip(tmp_path):
    for colours in (3, 256, 4000):
        image = np.random.default_rng(colours).integers(-1, colours - 1, (256, 256)) * 4099
        image[image < 0] = -1
        (tmp_path / "x.png").write_bytes(encode_png(image))
        assert (decoded_png(tmp_path / "x.png") == image).all()


def test_image_tiles_show_the_most_frequent_value(spark, small_dir, tmp_path):
    cells = q.flatten_mosaic(spark, small_dir).select("row", "col", "value").collect()
    colour = {int(r.dlbm): int(r.color[1:], 16) for r in spark.read.parquet(os.path.join(small_dir, "land_classes.parquet")).collect()}
    tiles = q.build_image_tiles(spark, small_dir, out_dir=str(tmp_path)).collect()
    path = {(r.z, r.x, r.y): r.path for r in spark.read.parquet(str(tmp_path / "image_tiles")).collect()}
    votes = {}
    for z in (3, 9, 13):
        size = SCHEME.span0 / 2**z / 256
        for row, col, value in cells:
            x = (GRID.x0 + (col + 0.5) * GRID.cell_size - SCHEME.x0) // size
            y = (SCHEME.y0 - GRID.y0 + (row + 0.5) * GRID.cell_size) // size
            votes.setdefault((z, int(x) >> 8, int(y) >> 8), {}).setdefault((int(y) & 255, int(x) & 255), Counter())[value] += 1
    found = {(t.z, t.x, t.y): (t.n_pixels, t.n_values) for t in tiles}
    assert {key for key in found if key[0] in (3, 9, 13)} == set(votes) and {z for z, _, _ in found} == set(range(14))
    for key, pixels in votes.items():
        best = {at: min(own, key=lambda v: (-own[v], v)) for at, own in pixels.items()}
        assert found[key] == (len(best), len(set(best.values())))
        image = np.full((256, 256), -1)
        for at, value in best.items():
            image[at] = colour.get(value, image_job.UNKNOWN)
        assert (decoded_png(path[key]) == image).all()


def test_land_change_compares_two_whole_rasters(spark, small_dir, tmp_path):
    dates = "2025-01-01 00:00:00", "2026-01-01 00:00:00"
    rasters = []
    for date in dates:
        layer = q.layer(spark, small_dir).where(F.col("updated_at") <= F.lit(date).cast("timestamp"))
        cells = rasterize(q.L.usable_parcels(q.L.current_versions(layer)))
        rasters.append({(r.row, r.col): r.value for r in cells.select("row", "col", "value").collect()})
    old, new = rasters
    pairs = {at: (old.get(at), new.get(at)) for at in old.keys() | new.keys()}
    found = q.land_change_raster_job(spark, small_dir, *dates, str(tmp_path))
    assert {(r.old_value, r.new_value): r.n_cells for r in found.collect()} == Counter(pairs.values())
    changed = spark.read.parquet(str(tmp_path / "change_raster")).collect()
    assert {(r.row, r.col): (r.old_value, r.new_value) for r in changed} == {at: p for at, p in pairs.items() if p[0] != p[1]}
    swapped = rows_of_spark(q.land_change_raster_job(spark, small_dir, *dates[::-1]).select("new_value", "old_value", "n_cells"))
    assert swapped == rows_of_spark(found)
