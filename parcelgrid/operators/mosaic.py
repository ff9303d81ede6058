"""Mosaic operators over sparse cell tables.

A raster is a set of rows ``(raster_id, row, [blk,] col, value)``; NoData cells
are absent.  ``blk`` is the column block (``col >> 8``) that the rasterizer
partitions on; operators that keep ``(row, blk)`` among their grouping keys
reuse that partitioning instead of shuffling cells again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelgrid.config import BLOCK_COLS, GRID, MAX_LEVEL, Grid, input_tasks
from parcelgrid.operators.rasterize import partition_spans, polygon_spans, span_cells

_BLOCK_SHIFT = BLOCK_COLS.bit_length() - 1


def with_block(cells: DataFrame) -> DataFrame:
    """Make sure a cell table carries its column block and is partitioned by row and block.

    Stored cells take about a byte each, so one file can hold more of them
    than a task should group; they are spread before anything is counted.
    """
    if "blk" in cells.columns:
        return cells
    return partition_spans(cells.withColumn("blk", F.shiftright("col", _BLOCK_SHIFT)))


def flatten(cells: DataFrame) -> DataFrame:
    """Copy a mosaic into one raster: the highest raster id wins each cell.

    NoData (an absent cell) never overwrites a value.  The result has
    ``raster_id = 0``, the id of the flattened raster.
    """
    c = with_block(cells)
    return c.groupBy("row", "blk", "col").agg(
        F.max_by("value", "raster_id").alias("value")
    ).select(F.lit(0).cast("long").alias("raster_id"), "row", "blk", "col", F.col("value").cast("int"))


def catalog(cells: DataFrame, grid: Grid = GRID) -> DataFrame:
    """One catalog entry per raster: footprint, cell count, grid and coordinate system."""
    return cells.groupBy("raster_id").agg(
        F.min("row").alias("row_min"), F.max("row").alias("row_max"),
        F.min("col").alias("col_min"), F.max("col").alias("col_max"),
        F.count(F.lit(1)).alias("n_cells"),
    ).select(
        F.col("raster_id").cast("long"), F.lit(None).cast("string").alias("path"),
        F.lit(grid.srid).cast("int").alias("srid"), F.lit(grid.cell_size).alias("cell_size"),
        "row_min", "row_max", "col_min", "col_max", "n_cells",
    )


def _majority_levels(cells: DataFrame, keys: list[str], max_level: int) -> DataFrame:
    """Majority value of every non-empty block at levels 1..max_level.

    Each level is computed from level 0 (a majority of majorities differs);
    ties go to the lowest value.  Cells are dealt once, by squares that hold
    whole blocks of the top level, so every level is counted where its cells
    are.  The number of tasks grows with the input, and a task's cells do not.
    """
    square = max(_BLOCK_SHIFT, max_level)
    parts = [F.shiftright("row", max_level).alias("row_part"), F.shiftright("col", square).alias("col_part")]
    dealt = cells.select(*keys, "row", "col", "value", *parts).repartition(input_tasks(cells), "row_part", "col_part")
    levels = dealt.select(
        *keys, "row_part", "col_part", "row", "col", "value",
        F.explode(F.sequence(F.lit(1), F.lit(max_level))).alias("level"),
    ).select(
        *keys, "row_part", "col_part", F.col("level").cast("int").alias("level"),
        F.expr("shiftright(row, level)").alias("row"),
        F.expr("shiftright(col, level)").alias("col"),
        "value",
    )
    block = [*keys, "row_part", "col_part", "level", "row", "col"]
    counts = levels.groupBy(*block, "value").agg(F.count(F.lit(1)).alias("n"))
    # Rank by count, then by lowest value: pack both into one orderable long.
    rank = F.col("n") * F.lit(1 << 32) + (F.lit(2147483647).cast("long") - F.col("value").cast("long"))
    return counts.groupBy(*block).agg(F.max_by("value", rank).alias("value")).select(
        *keys, "level", "row", "col", F.col("value").cast("int").alias("value")
    )


def pyramids(cells: DataFrame, max_level: int = MAX_LEVEL) -> DataFrame:
    """Reduced-resolution levels 1..max_level of each source raster, by majority."""
    return _majority_levels(cells, ["raster_id"], max_level)


def overviews(flat: DataFrame, max_level: int = MAX_LEVEL) -> DataFrame:
    """Overview levels 1..max_level of a flattened mosaic, by majority."""
    return _majority_levels(flat, [], max_level)


def statistics(cells: DataFrame) -> DataFrame:
    """Exact statistics of each raster's values (NoData cells are absent)."""
    return cells.groupBy("raster_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.min("value").cast("int").alias("min_value"),
        F.max("value").cast("int").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("std_value"),
    )


# Grid rows, about, from which mosaic statistics are estimated; smaller mosaics are read whole.
SAMPLE_ROWS = 2_000


def estimate_statistics(features: DataFrame, grid: Grid = GRID, by: str = "sheet_id", holes: str = "keep",
                        sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Quick statistics of the flattened mosaic of one raster per ``by``, without building it.

    The cell count is exact: the features' column spans are merged per grid
    row and block, and cells are never made for it.  Minimum, maximum, mean and
    population standard deviation come from the cells of evenly chosen grid
    rows.  A mosaic of up to ``sample_rows`` rows is read whole, so its figures
    are exact.  In a taller one, land classes lie in patches many rows high,
    and every class is met by its share of rows: mean and deviation then stay
    within 2% of the exact ones.
    """
    spans = partition_spans(polygon_spans(features, [by, "bsm", "value"], grid, holes))
    order = Window.partitionBy("row", "blk").orderBy("c0", "c1")
    before = F.coalesce(F.max("c1").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.col("c0") - 1)
    new = spans.select("row", F.greatest(F.lit(0), F.col("c1") - F.greatest(before, F.col("c0") - 1)).alias("cells"))
    total = new.agg(F.sum("cells").alias("n_cells"), F.min("row").alias("low"), F.max("row").alias("high")).first()
    step = max(1, ((total.high or 0) - (total.low or 0) + 1) // sample_rows)
    chosen = span_cells(spans.where(F.pmod(F.col("row"), F.lit(step)) == (total.low or 0) % step))
    # The highest raster wins a cell, and within it the highest parcel code.
    flat = chosen.groupBy("row", "blk", "col").agg(F.max_by("value", F.struct(by, "bsm")).alias("value"))
    return flat.agg(
        F.lit(total.n_cells or 0).cast("long").alias("n_cells"),
        F.min("value").cast("int").alias("min_value"),
        F.max("value").cast("int").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("std_value"),
    )


def attribute_table(cells: DataFrame) -> DataFrame:
    """Cells per value: the raster attribute table."""
    return cells.groupBy("value").agg(F.count(F.lit(1)).alias("n_cells")).select(
        F.col("value").cast("int"), "n_cells"
    )


def cell_size_ranges(cat: DataFrame, grid: Grid = GRID, max_level: int = MAX_LEVEL) -> DataFrame:
    """Display cell sizes each raster serves at each level.

    Level ``L`` has cells of ``cell_size * 2^L`` and serves sizes from that
    value (0 at level 0) up to, not including, ``cell_size * 2^(L+1)``; the top
    level has no upper limit.
    """
    lv = cat.select("raster_id", F.explode(F.sequence(F.lit(0), F.lit(max_level))).alias("level"))
    size = F.lit(grid.cell_size) * F.pow(F.lit(2.0), F.col("level"))
    return lv.select(
        F.col("raster_id").cast("long"), F.col("level").cast("int"),
        size.alias("cell_size"),
        F.when(F.col("level") == 0, F.lit(0.0)).otherwise(size).alias("min_cell_size"),
        F.when(F.col("level") == max_level, F.lit(None).cast("double"))
        .otherwise(F.lit(grid.cell_size) * F.pow(F.lit(2.0), F.col("level") + 1)).alias("max_cell_size"),
    )


def boundary(cat: DataFrame) -> DataFrame:
    """Union of raster footprints as maximal runs of columns per grid row.

    Footprints are expanded to grid rows, then merged per row with a running
    maximum of the run end (gaps and islands).  A row holds one entry per
    raster crossing it, so no window partition grows with the data.
    """
    rows = cat.where(F.col("row_min").isNotNull()).select(
        F.explode(F.sequence("row_min", "row_max")).alias("row"), "col_min", "col_max"
    )
    w = Window.partitionBy("row").orderBy("col_min", "col_max")
    before = F.max("col_max").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = rows.withColumn(
        "new_run", F.when(before.isNull() | (F.col("col_min") > before + 1), 1).otherwise(0)
    ).withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("row", "run").agg(
        F.min("col_min").alias("col_start"), F.max("col_max").alias("col_end")
    ).select(F.col("row").cast("long"), F.col("col_start").cast("long"), F.col("col_end").cast("long"))


def footprint_overlaps(cat: DataFrame, bucket: int = 4096) -> DataFrame:
    """Pairs of rasters whose footprints share a cell, with the shared rectangle.

    Footprints are assigned to the coarse grid buckets they touch and joined on
    the bucket, so only rasters that are near each other are compared.  A pair
    is reported by the one bucket holding the top-left cell of its shared
    rectangle, so it appears once.
    """
    fp = cat.where(F.col("row_min").isNotNull()).select(
        "raster_id", "row_min", "row_max", "col_min", "col_max",
        F.explode(F.sequence(F.floor(F.col("row_min") / bucket), F.floor(F.col("row_max") / bucket))).alias("br"),
    ).select(
        "*", F.explode(F.sequence(F.floor(F.col("col_min") / bucket), F.floor(F.col("col_max") / bucket))).alias("bc"),
    )
    a = fp.alias("a")
    b = fp.alias("b")
    pairs = a.join(
        b,
        (F.col("a.br") == F.col("b.br")) & (F.col("a.bc") == F.col("b.bc"))
        & (F.col("a.raster_id") < F.col("b.raster_id"))
        & (F.col("a.row_min") <= F.col("b.row_max")) & (F.col("b.row_min") <= F.col("a.row_max"))
        & (F.col("a.col_min") <= F.col("b.col_max")) & (F.col("b.col_min") <= F.col("a.col_max")),
    ).select(
        F.col("a.raster_id").alias("raster_a"), F.col("b.raster_id").alias("raster_b"),
        F.greatest("a.row_min", "b.row_min").alias("row_min"), F.least("a.row_max", "b.row_max").alias("row_max"),
        F.greatest("a.col_min", "b.col_min").alias("col_min"), F.least("a.col_max", "b.col_max").alias("col_max"),
        F.col("a.br").alias("br"), F.col("a.bc").alias("bc"),
    )
    own = (F.floor(F.col("row_min") / bucket) == F.col("br")) & (F.floor(F.col("col_min") / bucket) == F.col("bc"))
    return pairs.where(own).select(
        F.col("raster_a").cast("long"), F.col("raster_b").cast("long"),
        F.col("row_min").cast("long"), F.col("row_max").cast("long"),
        F.col("col_min").cast("long"), F.col("col_max").cast("long"),
        ((F.col("row_max") - F.col("row_min") + 1) * (F.col("col_max") - F.col("col_min") + 1)).cast("long")
        .alias("overlap_cells"),
    )


def conflict_cells(cells: DataFrame) -> DataFrame:
    """Cells covered by two or more rasters, their distinct values and the flattened value."""
    c = with_block(cells)
    agg = c.groupBy("row", "blk", "col").agg(
        F.count(F.lit(1)).cast("int").alias("n_rasters"),
        F.size(F.collect_set("value")).cast("int").alias("n_values"),
        F.max_by("value", "raster_id").cast("int").alias("value"),
    )
    return agg.where(F.col("n_rasters") >= 2).select(
        "row", "col", "n_rasters", "n_values", "value", (F.col("n_values") > 1).alias("conflict")
    )


def class_histogram(cells: DataFrame) -> DataFrame:
    """Cells per value within each raster."""
    return cells.groupBy("raster_id", "value").agg(F.count(F.lit(1)).alias("n_cells")).select(
        F.col("raster_id").cast("long"), F.col("value").cast("int"), "n_cells"
    )


def level_attribute_table(flat: DataFrame, levels: DataFrame) -> DataFrame:
    """Cells (or blocks) per value at level 0 and at every overview level."""
    base = flat.select(F.lit(0).alias("level"), "value")
    upper = levels.select("level", "value")
    return base.unionByName(upper).groupBy("level", "value").agg(F.count(F.lit(1)).alias("n_cells")).select(
        F.col("level").cast("int"), F.col("value").cast("int"), "n_cells"
    )


def seam_gaps(features: DataFrame, frames: DataFrame, grid: Grid = GRID) -> DataFrame:
    """Cells that features cover, but no feature of a sheet whose frame holds the cell.

    ``features`` has ``bsm, value, sheet_id, rings``; ``frames`` has
    ``sheet_id, xmin, ymin, xmax, ymax``.  A frame holds the cell centres from
    its western edge and its northern edge on, without the eastern and the
    southern one.  A sheet without a frame holds all its cells.  Returns
    ``row, col`` and the ``value``, ``bsm`` and ``sheet_id`` of the feature
    that wins the cell.

    One pass over the covered cells answers both questions, so the single and
    the sheet rasters are never built and joined.
    """
    edges = ["xmin", "ymin", "xmax", "ymax"]
    framed = features.select("bsm", "value", "sheet_id", "rings").join(frames.select("sheet_id", *edges), "sheet_id", "left")
    cells = span_cells(partition_spans(polygon_spans(framed, ["bsm", "value", "sheet_id", *edges], grid)))
    x = F.lit(grid.x0) + (F.col("col") + 0.5) * grid.cell_size
    y = F.lit(grid.y0) - (F.col("row") + 0.5) * grid.cell_size
    held = (x >= F.col("xmin")) & (x < F.col("xmax")) & (y > F.col("ymin")) & (y <= F.col("ymax"))
    settled = cells.groupBy("row", "blk", "col").agg(
        F.max_by(F.struct(F.col("value").cast("int").alias("value"), "bsm", "sheet_id"), "bsm").alias("winner"),
        F.bool_or(F.coalesce(held, F.lit(True))).alias("held"),
    )
    return settled.where(~F.col("held")).select("row", "col", "winner.*")
