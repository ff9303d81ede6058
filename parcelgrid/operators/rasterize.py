"""Scanline rasterization of polygon layers onto a categorical grid.

Plan shape (all built-in expressions, no Python workers):

1. Per feature row, ring points are mapped to grid units, every edge (the
   closing edge included) yields its crossings with the row centre lines, and
   the crossings are sorted and paired into column spans.  This stays inside
   the feature's own row, so the only data leaving the task are spans.
2. Spans are cut at fixed column blocks and hash-partitioned by
   ``(raster, row, block)``.  That one shuffle moves spans, not cells, and
   bounds every key to one block of one grid row, so a very large polygon is
   spread over many tasks.
3. Spans are exploded into cells after the shuffle; overlaps are settled by
   aggregating on ``(raster, row, block, col)``, which the span partitioning
   already satisfies, so no second exchange is planned.

Cell membership: a cell belongs to a polygon when its centre is inside.  Edges
are ordered top to bottom before the crossing is computed, so two polygons
sharing an edge compute the same crossing.  ``holes="keep"`` pairs crossings of
all rings together (even-odd rule: holes stay empty); ``holes="fill"`` pairs
each ring on its own, so every ring is a solid polygon and the parcel covers
their union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelgrid.config import BLOCK_COLS, GRID, Grid, input_tasks

_BLOCK_SHIFT = BLOCK_COLS.bit_length() - 1
assert 1 << _BLOCK_SHIFT == BLOCK_COLS


def _ring_edges(rings: Column, grid: Grid, per_ring: bool) -> Column:
    """Edges of every ring (closing edge included) that cross a row centre line.

    Each edge is ordered top to bottom and carries the first and last row it
    crosses and its slope in columns per row.
    """
    def ring_edges(r: Column, k: Column) -> Column:
        pts = F.transform(
            r,
            lambda p: F.struct(
                ((p[0] - F.lit(grid.x0)) / F.lit(grid.cell_size)).alias("u"),
                ((F.lit(grid.y0) - p[1]) / F.lit(grid.cell_size)).alias("v"),
            ),
        )
        rotated = F.concat(F.slice(pts, 2, F.size(pts)), F.slice(pts, 1, 1))

        def edge(a: Column, b: Column) -> Column:
            down = a["v"] <= b["v"]
            v_lo = F.least(a["v"], b["v"])
            v_hi = F.greatest(a["v"], b["v"])
            u_lo = F.when(down, a["u"]).otherwise(b["u"])
            u_hi = F.when(down, b["u"]).otherwise(a["u"])
            return F.struct(
                (k if per_ring else F.lit(0)).alias("k"),
                F.ceil(v_lo - 0.5).alias("r0"),
                (F.ceil(v_hi - 0.5) - 1).alias("r1"),
                v_lo.alias("v_lo"),
                u_lo.alias("u_lo"),
                F.when(v_hi > v_lo, (u_hi - u_lo) / (v_hi - v_lo)).alias("slope"),
            )

        return F.zip_with(pts, rotated, edge)

    edges = F.flatten(F.transform(F.filter(rings, lambda r: F.size(r) > 0), ring_edges))
    return F.filter(edges, lambda e: e["r1"] >= e["r0"])


def _crossings(edges: Column) -> Column:
    """Sorted crossings ``(k, row, u)`` of the edges with the row centre lines."""
    return F.array_sort(F.flatten(F.transform(
        edges,
        lambda e: F.transform(
            F.sequence(e["r0"], e["r1"]),
            lambda row: F.struct(
                e["k"].alias("k"),
                row.alias("row"),
                (e["u_lo"] + (row + 0.5 - e["v_lo"]) * e["slope"]).alias("u"),
            ),
        ),
    )))


def _pair_spans(crossings: Column) -> Column:
    """Pair consecutive sorted crossings into column spans ``(row, c0, c1)``.

    Within one ring set and row the crossings are even in number and sorted, so
    pairs (0, 1), (2, 3), ... never straddle two rows.
    """
    m = F.size(crossings)
    pairs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.floor(m / 2).cast("int") - 1, F.lit(0))),
        lambda j: F.struct(
            crossings[2 * j]["row"].alias("row"),
            F.ceil(crossings[2 * j]["u"] - 0.5).alias("c0"),
            (F.ceil(crossings[2 * j + 1]["u"] - 0.5) - 1).alias("c1"),
        ),
    )
    return F.when(m >= 2, F.filter(pairs, lambda s: s["c1"] >= s["c0"])).otherwise(
        F.array().cast("array<struct<row:bigint,c0:bigint,c1:bigint>>"))


def polygon_spans(features: DataFrame, keys: Sequence[str], grid: Grid = GRID,
                  holes: str = "keep", rings: str = "rings") -> DataFrame:
    """Covered column spans of every feature, one row per (feature, row, block).

    Output: ``keys``, ``row``, ``blk``, ``c0``, ``c1`` (inclusive columns,
    all within block ``blk``).
    """
    if holes not in ("keep", "fill"):
        raise ValueError("holes must be 'keep' or 'fill'")
    edges = features.select(*keys, _ring_edges(F.col(rings), grid, holes == "fill").alias("_e"))
    crossings = edges.select(*keys, _crossings(F.col("_e")).alias("_x"))
    spans = crossings.select(*keys, F.explode(_pair_spans(F.col("_x"))).alias("s")).select(
        *keys, F.col("s.row").alias("row"), F.col("s.c0").alias("c0"), F.col("s.c1").alias("c1")
    )
    blocks = spans.select(
        *keys, "row", "c0", "c1",
        F.explode(F.sequence(F.shiftright("c0", _BLOCK_SHIFT), F.shiftright("c1", _BLOCK_SHIFT))).alias("blk"),
    )
    return blocks.select(
        *keys, "row", "blk",
        F.greatest(F.col("c0"), F.shiftleft("blk", _BLOCK_SHIFT)).alias("c0"),
        F.least(F.col("c1"), F.shiftleft("blk", _BLOCK_SHIFT) + (BLOCK_COLS - 1)).alias("c1"),
    )


def partition_spans(spans: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hash-partition spans by (row, block): the rasterizer's one shuffle.

    The raster id is left out of the key on purpose: per-raster overlap
    resolution, flattening across rasters and seam checks all group by
    ``(..., row, blk, col)`` and so reuse this partitioning without another
    exchange.  Rasters overlap only along seams, so no key grows hot.  A span
    holds many cells, so the number of tasks is fixed beforehand instead of
    following from the spans' few bytes.  It grows with the files that the spans
    come from, so a task's cells do not; ``tasks`` gives it for other sources.
    """
    return spans.repartition(tasks or input_tasks(spans), "row", "blk")


def span_cells(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per covered cell (keeps every other column)."""
    others = [c for c in spans.columns if c not in ("c0", "c1")]
    return spans.select(*others, F.explode(F.sequence("c0", "c1")).alias("col"))


def coverage(features: DataFrame, grid: Grid = GRID, by: str | None = None,
             holes: str = "keep", id_col: str = "bsm", value_col: str = "value", tasks: int | None = None) -> DataFrame:
    """Every (feature, cell) pair: the cells each feature covers, partitioned by cell.

    Output: ``[by]``, ``row``, ``blk``, ``col``, ``id_col``, ``value_col``.
    """
    keys = ([by] if by else []) + [id_col, value_col]
    spans = partition_spans(polygon_spans(features, keys, grid, holes), tasks)
    return span_cells(spans)


def resolve_cells(cover: DataFrame, by: str | None = None, id_col: str = "bsm",
                  value_col: str = "value", extra: bool = False) -> DataFrame:
    """Settle overlaps: the feature with the highest id wins each cell.

    Output: ``raster_id`` (``by`` or 0), ``row``, ``blk``, ``col``, ``value``
    and the winning ``winner``; with ``extra``, also the number of covering
    features and of their distinct values.  ``blk`` (the column block) is kept
    so later steps can group on the same partitioning.
    """
    group = ([by] if by else []) + ["row", "blk", "col"]
    aggs = [
        F.max_by(F.col(value_col), F.col(id_col)).alias("value"),
        F.max(F.col(id_col)).alias("winner"),
    ]
    if extra:
        aggs += [
            F.count(F.lit(1)).cast("int").alias("n_features"),
            F.size(F.collect_set(F.col(value_col))).cast("int").alias("n_values"),
        ]
    cells = cover.groupBy(*group).agg(*aggs)
    raster = F.col(by).cast("long") if by else F.lit(0).cast("long")
    extra_cols = ["n_features", "n_values"] if extra else []
    return cells.select(
        raster.alias("raster_id"), "row", "blk", "col", F.col("value").cast("int").alias("value"),
        "winner", *extra_cols,
    )


def rasterize(features: DataFrame, grid: Grid = GRID, by: str | None = None,
              holes: str = "keep", id_col: str = "bsm", value_col: str = "value", tasks: int | None = None) -> DataFrame:
    """Burn feature values into a categorical raster (or one raster per ``by`` key).

    Returns ``raster_id, row, blk, col, value, winner``: one row per covered cell
    and raster.  The highest ``id_col`` wins overlaps within a raster;
    uncovered cells are NoData and absent.
    """
    cover = coverage(features, grid, by, holes, id_col, value_col, tasks)
    return resolve_cells(cover, by, id_col, value_col)
