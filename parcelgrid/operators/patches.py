"""Connected patches of one value in a raster of any extent."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelgrid.config import BLOCK_COLS, GRID, Grid, input_tasks, ship_package, shared_dir
from parcelgrid.operators.mosaic import with_block

# Rows and columns of the blocks in which cells are joined first.
SIDE = 256
# A cell's position as one number: row times this, plus column.
ROW_STEP = 1 << 32


def joined_roots(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For nodes 0 to ``size`` - 1, the smallest node that the links ``a`` - ``b`` reach.

    Each round hangs the larger root of every open link below the smaller one
    and then points all nodes straight at their roots.
    """
    root = np.arange(size)
    while True:
        ends = root[a], root[b]
        open_links = ends[0] != ends[1]
        if not open_links.any():
            return root
        a, b = a[open_links], b[open_links]
        np.minimum.at(root, np.maximum(*ends)[open_links], np.minimum(*ends)[open_links])
        while (root[root] != root).any():
            root = root[root]


_BLOCK_PATCH = "patch long, value int, n_cells long, row_max long, col_min long, col_max long, marked boolean, leaving array<long>, entering array<long>"


def block_patches(strips: pd.DataFrame) -> pd.DataFrame:
    """Patches within one block of ``SIDE`` by ``SIDE`` cells, given as rows of ``(row, cells)``.

    ``leaving`` lists the cells just outside the block, to the east and south,
    that a patch touches; ``entering`` its own cells at the western and
    northern edge.  A patch is ``marked`` when one of its cells is.
    """
    cells = [(row, cell["col"], cell["value"], cell["mark"]) for row, own in zip(strips["row"], strips["cells"]) for cell in own]
    row, col, value, mark = np.array(sorted(cells), np.int64).T
    place = np.full((SIDE + 1, SIDE + 1), -1)
    r, c = row % SIDE, col % SIDE
    place[r, c] = np.arange(len(row))
    links = []
    for other in (place[r, c + 1], place[r + 1, c]):
        same = (other >= 0) & (value[other] == value)
        links.append((np.flatnonzero(same), other[same]))
    root = joined_roots(*map(np.concatenate, zip(*links)), len(row))
    own, patch, counts = np.unique(root, return_inverse=True, return_counts=True)
    at = row * ROW_STEP + col
    out = pd.DataFrame({"patch": at[own], "value": value[own], "n_cells": counts})
    bounds = pd.DataFrame({"patch": patch, "row": row, "col": col, "mark": mark}).groupby("patch")
    out["row_max"], out["col_min"], out["col_max"] = bounds["row"].max(), bounds["col"].min(), bounds["col"].max()
    out["marked"] = bounds["mark"].max() > 0
    listed = lambda *chosen: [list(x) for x in _grouped(patch, chosen, len(own))]
    out["leaving"] = listed((c == SIDE - 1, at + 1), (r == SIDE - 1, at + ROW_STEP))
    out["entering"] = listed(((c == 0) | (r == 0), at))
    return out


def _grouped(patch: np.ndarray, chosen: tuple, patches: int) -> list[np.ndarray]:
    """The positions chosen by ``(mask, positions)`` pairs, by patch."""
    owner = np.concatenate([patch[mask] for mask, _ in chosen])
    order = np.argsort(owner, kind="stable")
    positions = np.concatenate([at[mask] for mask, at in chosen])[order]
    return np.split(positions, np.searchsorted(owner[order], np.arange(1, patches)))


def smallest_linked(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as ``node`` and ``root``; roots are left out.

    ``links`` has columns ``a`` and ``b``.  In turn, the larger and the smaller
    neighbours of every node are linked to the smallest node among them, until
    all that is left are links to roots.  A road across the whole map takes a
    number of rounds that grows with the logarithm of its length.  Rounds are
    checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)

    def settled(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        down = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        down = down.checkpoint(eager=True)
        return down, tuple(down.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges, state = settled(links)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").distinct()
        least = up.groupBy("a").agg(F.min("b").alias("low"))
        edges, now = settled(up.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least))
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def land_patches(cells: DataFrame) -> DataFrame:
    """Group the cells of one raster into connected patches of equal value.

    ``cells`` has one row per covered cell: ``row, col, value``.  Cells are
    neighbours when they share an edge.  Returns one row per patch:
    ``first_row, first_col`` (its first cell by row, then column), ``value``,
    ``n_cells``, ``row_max``, ``col_min`` and ``col_max``.  Where cells have a
    boolean column ``mark``, ``marked`` tells the patches with a marked cell.

    Cells are joined within blocks of 256 by 256 first, so only patches that
    touch a block's edge take part in the search across blocks.  No task holds
    more than a block, whatever the size of a patch.
    """
    ship_package(cells.sparkSession)
    mark = F.col("mark") if "mark" in cells.columns else F.lit(False)
    strips = with_block(cells).groupBy("row", "blk").agg(F.collect_list(F.struct("col", "value", mark.alias("mark"))).alias("cells"))
    dealt = strips.withColumn("band", F.floor(F.col("row") / SIDE)).repartition(input_tasks(cells), "band", "blk")
    blocks = dealt.groupBy("band", "blk").applyInPandas(block_patches, _BLOCK_PATCH)
    shared_dir(cells.sparkSession)
    blocks = blocks.checkpoint(eager=True)
    leaving = blocks.select(F.explode("leaving").alias("at"), "value", F.col("patch").alias("a"))
    entering = blocks.select(F.explode("entering").alias("at"), "value", F.col("patch").alias("b"))
    roots = smallest_linked(leaving.join(entering, ["at", "value"]).select("a", "b"))
    whole = blocks.join(roots, blocks["patch"] == roots["node"], "left").groupBy(F.coalesce("root", "patch").alias("first")).agg(
        F.first("value").alias("value"), F.sum("n_cells").alias("n_cells"), F.max("row_max").alias("row_max"),
        F.min("col_min").alias("col_min"), F.max("col_max").alias("col_max"),
        F.bool_or("marked").alias("marked"))
    return whole.select(
        F.floor(F.col("first") / ROW_STEP).alias("first_row"), F.pmod("first", F.lit(ROW_STEP)).alias("first_col"),
        "value", "n_cells", "row_max", "col_min", "col_max", *["marked"] * ("mark" in cells.columns))


def framed_rectangles(frames: DataFrame, grid: Grid = GRID) -> DataFrame:
    """The cells whose centres lie in each frame, as rows ``r0`` to ``r1`` and columns ``c0`` to ``c1``.

    A frame holds centres on its western and northern edge, not those on the
    eastern and southern one.
    """

    def first(edge, offset, beyond):
        """The first row or column whose centre is at or beyond an edge."""
        near = F.floor(offset / grid.cell_size)
        return F.array_min(F.filter(F.sequence(near - 2, near + 2), lambda i: beyond(i + 0.5, edge)))

    column = lambda x: first(F.col(x), F.col(x) - grid.x0, lambda i, edge: grid.x0 + i * grid.cell_size >= edge)
    row = lambda y: first(F.col(y), grid.y0 - F.col(y), lambda i, edge: grid.y0 - i * grid.cell_size <= edge)
    found = frames.select(row("ymax").alias("r0"), (row("ymin") - 1).alias("r1"), column("xmin").alias("c0"), (column("xmax") - 1).alias("c1"))
    return found.where("r0 <= r1 and c0 <= c1")


def coverage_gaps(cells: DataFrame, frames: DataFrame, grid: Grid = GRID) -> DataFrame:
    """Connected areas within the map sheets' frames that no cell of a raster covers.

    Returns one row per gap, shaped as in ``land_patches``, and ``at_edge``:
    whether the gap touches a cell outside all frames, so that it may be the
    margin of the survey.

    Frames are compared with the raster as lists of columns by row and column
    block, the partitioning that the raster already has; only gap cells become
    rows.  Cells outside all frames are looked for along the frames' rims alone.

    The table of frames is small, but the lists made from it are as large as
    the map.  Joins therefore merge them and never send them to every task.
    """
    rectangles = framed_rectangles(frames, grid)
    place = ["row", "blk"]
    blk = F.floor(F.col("col") / BLOCK_COLS)
    west = F.col("blk") * BLOCK_COLS
    spans = rectangles.withColumn("blk", F.explode(F.sequence(F.floor(F.col("c0") / BLOCK_COLS), F.floor(F.col("c1") / BLOCK_COLS))))
    spans = spans.select(F.explode(F.sequence("r0", "r1")).alias("row"), "blk",
                         F.sequence(F.greatest("c0", west), F.least("c1", west + BLOCK_COLS - 1)).alias("cols"))
    framed = spans.groupBy(*place).agg(F.array_distinct(F.flatten(F.collect_list("cols"))).alias("framed"))

    at = lambda row, col: F.struct(row.alias("row"), col.alias("col"))
    rows, cols = F.sequence("r0", "r1"), F.sequence("c0", "c1")
    rim = F.concat(
        F.transform(cols, lambda c: at(F.col("r0") - 1, c)), F.transform(cols, lambda c: at(F.col("r1") + 1, c)),
        F.transform(rows, lambda r: at(r, F.col("c0") - 1)), F.transform(rows, lambda r: at(r, F.col("c1") + 1)))
    outside = rectangles.select(F.inline(rim)).distinct().withColumn("blk", blk).join(framed.hint("merge"), place, "left")
    outside = outside.where(~F.coalesce(F.array_contains("framed", F.col("col")), F.lit(False)))
    steps = F.array(*[at(F.col("row") + r, F.col("col") + c) for r, c in ((0, 1), (0, -1), (1, 0), (-1, 0))])
    edge = outside.select(F.inline(steps)).withColumn("blk", blk).groupBy(*place).agg(F.collect_set("col").alias("edge"))

    none = F.array().cast("array<bigint>")
    covered = with_block(cells).groupBy(*place).agg(F.collect_set(F.col("col").cast("long")).alias("covered"))
    compared = framed.join(covered.hint("merge"), place, "left").join(edge.hint("merge"), place, "left")
    gaps = compared.select(*place, F.explode(F.array_except("framed", F.coalesce("covered", none))).alias("col"), F.coalesce("edge", none).alias("edge"))
    marked = gaps.select(*place, "col", F.lit(0).alias("value"), F.array_contains("edge", F.col("col")).alias("mark"))
    return land_patches(marked).drop("value").withColumnRenamed("marked", "at_edge")
