"""Coloured image tiles of a categorical raster, for web maps without an image server."""

from __future__ import annotations

import os
import uuid
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelgrid.config import GRID, SCHEME, Grid, TileScheme, shared_dir, ship_package
from parcelgrid.functions.labels import padded_code
from parcelgrid.plans.raster_job import new_run
from parcelgrid.sources.png import CLEAR, encode_png

# Pixels along the side of a tile, and the deepest zoom, where a pixel is about a cell.
PIXELS = 256
MAX_ZOOM = 13
# Colour of values that the class list has no colour for.
UNKNOWN = 0xFF00FF
# Zooms that are counted from one table of votes.
VOTE_ZOOMS = 4


def pixel_values(cells: DataFrame, max_zoom: int = MAX_ZOOM, grid: Grid = GRID, scheme: TileScheme = SCHEME) -> DataFrame:
    """The most frequent value of the cells in each pixel of every zoom: ``z, px, py, value``.

    Ties go to the lowest value.  Pixels of a zoom are unions of those below,
    so the cells are counted once, at the deepest zoom, and the counts by
    value are added up from there; no vote is lost on the way.
    """
    shared_dir(cells.sparkSession)
    size = scheme.span0 / 2**max_zoom / PIXELS
    x = F.lit(grid.x0) + (F.col("col") + 0.5) * grid.cell_size
    y = F.lit(grid.y0) - (F.col("row") + 0.5) * grid.cell_size
    votes = cells.groupBy(F.floor((x - scheme.x0) / size).alias("px"), F.floor((F.lit(scheme.y0) - y) / size).alias("py"), "value").agg(
        F.count("*").alias("n"))
    levels, top = [], max_zoom
    while top >= 0:
        votes = votes.checkpoint(eager=True)
        low = max(0, top - VOTE_ZOOMS + 1)
        zooms = votes.withColumn("up", F.explode(F.sequence(F.lit(0), F.lit(top - low))))
        levels.append(zooms.select((F.lit(top) - F.col("up")).alias("z"), F.expr("shiftright(px, up)").alias("px"), F.expr("shiftright(py, up)").alias("py"), "value", "n"))
        up = top - low + 1
        votes = votes.groupBy(F.shiftright("px", up).alias("px"), F.shiftright("py", up).alias("py"), "value").agg(F.sum("n").alias("n"))
        top = low - 1
    counts = reduce(DataFrame.union, levels).groupBy("z", "px", "py", "value").agg(F.sum("n").alias("n"))
    # Most votes first, then the lowest value.
    return counts.groupBy("z", "px", "py").agg(F.max_by("value", F.struct("n", -F.col("value").cast("long"))).alias("value"))


def write_image_tiles(pixels: DataFrame, classes: DataFrame, folder: str) -> DataFrame:
    """Write pixels as ``<z>/<x>/<y>.png`` below ``folder``; lists the tiles with their ``path``.

    ``classes`` gives the colour (``#rrggbb``) of each class code ``dlbm``.  A
    task holds one tile at a time.  Images are renamed into place, so a
    repeated task leaves no half-written one.
    """
    ship_package(pixels.sparkSession)
    folder = folder[len("file:"):] if folder.startswith("file:") else folder

    def write(tile: pd.DataFrame) -> pd.DataFrame:
        z, x, y = (int(tile[c].iloc[0]) for c in ("z", "x", "y"))
        colours = np.full((PIXELS, PIXELS), CLEAR)
        colours[tile["py"] % PIXELS, tile["px"] % PIXELS] = tile["colour"]
        path = os.path.join(folder, str(z), str(x), f"{y}.png")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        part = f"{path}.{uuid.uuid4().hex[:8]}.tmp"
        with open(part, "wb") as f:
            f.write(encode_png(colours))
        os.replace(part, path)
        return pd.DataFrame({"z": [z], "x": [x], "y": [y], "n_pixels": [len(tile)], "n_values": [tile["value"].nunique()], "path": [path]})

    colour = F.conv(F.substring("color", 2, 6), 16, 10).cast("int")
    known = classes.select(F.col("dlbm").alias("code"), colour.alias("colour"))
    painted = pixels.withColumn("code", padded_code("value")).join(known, "code", "left").select(
        "z", F.shiftright("px", 8).alias("x"), F.shiftright("py", 8).alias("y"), "px", "py", "value", F.coalesce("colour", F.lit(UNKNOWN)).alias("colour"))
    return painted.groupBy("z", "x", "y").applyInPandas(write, "z int, x long, y long, n_pixels int, n_values int, path string")


def image_tile_job(flat: DataFrame, classes: DataFrame, out_dir: str, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Cut a flattened raster into image tiles for zooms 0 to ``max_zoom``.

    Each run writes a complete set into a folder of its own below ``tiles``.
    The table ``image_tiles`` then names the images of the last run, replacing
    the earlier list, and is returned.
    """
    tiles = write_image_tiles(pixel_values(flat, max_zoom), classes, new_run(os.path.join(out_dir, "tiles")))
    listed = os.path.join(out_dir, "image_tiles")
    tiles.write.mode("overwrite").parquet(listed)
    return flat.sparkSession.read.parquet(listed)
