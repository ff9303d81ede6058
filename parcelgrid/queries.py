"""Published queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the parcel layer and its lookups as Parquet
(``land_parcels``, ``admin_units``, ``land_classes``, ``folder_listings``).
Every query reads the whole tables; nothing is sampled or capped except where
a ranking is the point of the query.  Jobs that write files (shards, rasters,
tiles) live in ``parcelgrid.plans`` and are re-exported here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.config import GRID, MAX_LEVEL, SCHEME
from parcelgrid.functions import geometry as G
from parcelgrid.functions.labels import padded_code, trim_space
from parcelgrid.operators import layer as L
from parcelgrid.operators import mosaic as M
from parcelgrid.operators.rasterize import coverage, partition_spans, polygon_spans, rasterize as burn
from parcelgrid.operators.rasterize import resolve_cells
from parcelgrid.sources.tables import read_table

# Sample display window over the test county block (x 101.05..101.25, y 39.80..39.95).
SAMPLE_EXTENT = (101.05, 39.80, 101.25, 39.95)


# ---------------------------------------------------------------- building blocks

def layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "land_parcels")


# Columns every query over usable parcels needs: code, label, version, geometry.
PARCEL_CORE = ("bsm", "dlbm", "updated_at", "geometry")


def current(spark: SparkSession, tables_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Current versions, of only ``columns`` when given.

    The latest version is picked by ``max_by`` over a struct of the row, which
    the optimizer cannot prune, so narrowing the columns first is what keeps
    the Parquet scan to the columns a query uses.
    """
    lay = layer(spark, tables_dir)
    if columns is not None:
        lay = lay.select(*columns)
    return L.current_versions(lay)


def usable(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable current parcels with the core columns and any ``extra`` ones."""
    return L.usable_parcels(current(spark, tables_dir, PARCEL_CORE + tuple(extra)))


def raster_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raster of all usable parcels, with the winning parcel per cell."""
    return burn(usable(spark, tables_dir))


def sheet_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raster per map sheet (raster_id = sheet_id), holes kept empty."""
    return burn(usable(spark, tables_dir, ("sheet_id",)), by="sheet_id")


def flat_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.flatten(sheet_cells(spark, tables_dir))


def _job(spark: SparkSession, name: str, out_dir: str | None) -> str:
    """The folder a job writes to: the caller's, or a fresh one in the shared folder."""
    from parcelgrid.config import job_dir

    return out_dir or job_dir(spark, name)


def _stored(result: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write a result as the table ``name``, replacing an earlier one, and read it back."""
    import os

    from parcelgrid.plans.raster_job import _save

    return _save(result, os.path.join(_job(result.sparkSession, name, out_dir), name))


def cell_counts_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.attribute_table(raster_cells(spark, tables_dir))


def mosaic_catalog_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.catalog(sheet_cells(spark, tables_dir))


# ---------------------------------------------------------------- layer

def current_parcels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current version of each parcel: latest edit, copies collapsed; stored as a table."""
    return _stored(current(spark, tables_dir), "current_parcels", out_dir)


def parcel_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each parcel with the times it held and was shown; stored as a table."""
    history = L.version_history(layer(spark, tables_dir)).select(
        "bsm", "updated_at", "valid_to", "loaded_at", "shown_to", "dlbm", "zldwdm", "sheet_id", "geometry")
    return _stored(history, "parcel_history", out_dir)


def read_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layer as normalised features with bounding box, counts and srid."""
    return L.read_features(layer(spark, tables_dir)).select(
        "fid", "updated_at", "loaded_at", "dlbm", "zldwdm", "sheet_id", "rings",
        "xmin", "ymin", "xmax", "ymax", "n_rings", "n_points", "srid",
    )


def select_fields(spark: SparkSession, tables_dir: str, fields=("dlbm",)) -> DataFrame:
    """The layer projected to the parcel code, the label fields and the geometry."""
    return L.select_fields(layer(spark, tables_dir), fields)


def filter_extent(spark: SparkSession, tables_dir: str, extent=SAMPLE_EXTENT) -> DataFrame:
    """Rows whose bounding box meets a display extent (the sample window by default)."""
    return L.filter_extent(layer(spark, tables_dir), extent)


def define_crs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row stamped with coordinate system 4610; coordinates untouched."""
    return L.define_crs(layer(spark, tables_dir)).select("bsm", "updated_at", "srid", "geometry")


# ---------------------------------------------------------------- labels and checks


# ---------------------------------------------------------------- rasters

def rasterize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All usable parcels burnt into one raster; highest parcel code wins overlaps."""
    return raster_cells(spark, tables_dir).select("row", "col", "value")


def rasterize_by_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One raster per map sheet, from the parcels filed under it."""
    return sheet_cells(spark, tables_dir).select("raster_id", "row", "col", "value")


def class_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raster cells per land-class value over all usable parcels, holes kept."""
    return cell_counts_table(spark, tables_dir)


def overlap_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells covered by two or more usable parcels, and the winner of each."""
    cells = resolve_cells(coverage(usable(spark, tables_dir)), extra=True)
    return cells.where(F.col("n_features") >= 2).select(
        "row", "col", F.col("n_features").alias("n_parcels"), "n_values",
        F.col("winner").alias("winner_bsm"), "value",
    )


def overlapping_parcel_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of usable parcels sharing covered cells, with the shared count.

    Spans are joined to spans on (row, block), so only spans of one grid row
    and one column block meet; the overlap of two spans is the number of cells
    they share in that row.  A block row holds at most 256 disjoint spans, so
    the candidates that do not overlap are bounded by the block width; every
    other candidate is a pair the result must report.
    """
    spans = partition_spans(polygon_spans(usable(spark, tables_dir), ["bsm", "value"]))
    a = spans.alias("a")
    b = spans.alias("b")
    shared = a.join(
        b,
        (F.col("a.row") == F.col("b.row")) & (F.col("a.blk") == F.col("b.blk"))
        & (F.col("a.bsm") < F.col("b.bsm"))
        & (F.col("a.c0") <= F.col("b.c1")) & (F.col("b.c0") <= F.col("a.c1")),
    ).select(
        F.col("a.bsm").alias("bsm_a"), F.col("b.bsm").alias("bsm_b"),
        (F.least("a.c1", "b.c1") - F.greatest("a.c0", "b.c0") + 1).alias("n"),
        (F.col("a.value") == F.col("b.value")).alias("same_value"),
    )
    return shared.groupBy("bsm_a", "bsm_b").agg(
        F.sum("n").cast("long").alias("shared_cells"), F.first("same_value").alias("same_value")
    )


def class_cells_by_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raster cells per location unit and value, each cell going to its winner's unit."""
    use = usable(spark, tables_dir, ("zldwdm",))
    cells = burn(use.select("bsm", "value", "rings"))
    units_of = current(spark, tables_dir, ("bsm", "updated_at", "zldwdm")).select(
        F.col("bsm").alias("winner"),
        F.when(trim_space("zldwdm") == "", F.lit(None)).otherwise(trim_space("zldwdm")).alias("zldwdm"),
    )
    per = cells.groupBy("winner", "value").agg(F.count(F.lit(1)).alias("n_cells"))
    coded = per.join(units_of, "winner").groupBy("zldwdm", "value").agg(F.sum("n_cells").alias("n_cells"))
    units = read_table(spark, tables_dir, "admin_units").select("zldwdm", "unit_name")
    return coded.join(units, "zldwdm", "left").select(
        "zldwdm", F.col("value").cast("int"), F.col("n_cells").cast("long"), "unit_name")


def sheet_seam_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Covered cells that every sheet raster loses once it is cut to its sheet's frame."""
    frames = read_table(spark, tables_dir, "map_sheets")
    return M.seam_gaps(usable(spark, tables_dir, ("sheet_id",)), frames)


# ---------------------------------------------------------------- mosaic

def flatten_mosaic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet rasters copied into one raster; highest raster id wins overlaps."""
    return flat_cells(spark, tables_dir).select("raster_id", "row", "col", "value")


def mosaic_catalog(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One catalog entry per sheet raster with footprint and cell count; stored as a table."""
    return _stored(mosaic_catalog_table(spark, tables_dir), "mosaic_catalog", out_dir)


def build_pyramids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Levels 1..3 of each sheet raster by majority of values; stored as a table."""
    return _stored(M.pyramids(sheet_cells(spark, tables_dir), MAX_LEVEL), "build_pyramids", out_dir)


def build_overviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Levels 1..3 of the flattened mosaic by majority of values; stored as a table."""
    return _stored(M.overviews(flat_cells(spark, tables_dir), MAX_LEVEL), "build_overviews", out_dir)


def cell_size_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display cell-size range each raster serves per level."""
    return M.cell_size_ranges(mosaic_catalog_table(spark, tables_dir))


def mosaic_boundary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Union of raster footprints as runs of columns per grid row; stored as a table."""
    return _stored(M.boundary(mosaic_catalog_table(spark, tables_dir)), "mosaic_boundary", out_dir)


def raster_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact statistics of each sheet raster's values."""
    return M.statistics(sheet_cells(spark, tables_dir))


def estimate_mosaic_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quick statistics of the flattened mosaic: exact cell count, values from a sample of grid rows."""
    return M.estimate_statistics(usable(spark, tables_dir, ("sheet_id",)), by="sheet_id")


def raster_attribute_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cells per value of the flattened raster; stored as a table."""
    return _stored(M.attribute_table(flat_cells(spark, tables_dir)), "raster_attribute_table", out_dir)


def overview_attribute_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells per value at level 0 and every overview level."""
    flat = flat_cells(spark, tables_dir)
    return M.level_attribute_table(flat, M.overviews(flat, MAX_LEVEL))


def mosaic_legend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend of the flattened mosaic: class name, group, colour, count and share."""
    from pyspark.sql import Window

    table = M.attribute_table(flat_cells(spark, tables_dir)).withColumn("code", padded_code("value"))
    classes = read_table(spark, tables_dir, "land_classes").select(
        F.col("dlbm").alias("code"), "dlmc", "group_name", "color")
    total = F.sum("n_cells").over(Window.partitionBy())
    return table.join(classes, "code", "left").select(
        "value", "code", "dlmc", "group_name", "color", "n_cells",
        (F.col("n_cells") / total).alias("share"),
    )


def mosaic_footprint_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of sheet rasters whose footprints overlap, with the shared rectangle."""
    return M.footprint_overlaps(mosaic_catalog_table(spark, tables_dir))


def sheet_class_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells per value within each sheet raster."""
    return M.class_histogram(sheet_cells(spark, tables_dir))


def mosaic_conflict_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells where sheet rasters overlap, and whether they disagree."""
    return M.conflict_cells(sheet_cells(spark, tables_dir))


# ---------------------------------------------------------------- folder listings


# ---------------------------------------------------------------- tiles


def _depths(df: DataFrame) -> DataFrame:
    return df.withColumn("depths", G.nesting_depths(F.col("rings")))


# ---------------------------------------------------------------- jobs writing files


def raster_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sheet rasters written as GeoTIFF blocks and read back: cells written, read and mismatched."""
    import os

    from parcelgrid.plans.raster_job import raster_round_trip as round_trip

    cells = sheet_cells(spark, tables_dir).select("raster_id", "row", "col", "value")
    return round_trip(cells, os.path.join(_job(spark, "raster-round-trip", out_dir), "rasters"))


def rasterize_shards(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export shards, then burn each shard into its own raster and write it as GeoTIFF."""
    import os

    from parcelgrid.plans.raster_job import _save, export_shards, rasterize_shards as burn_shards
    from parcelgrid.plans.raster_job import write_sheet_rasters

    out = _job(spark, "shard-rasters", out_dir)
    shards = export_shards(layer(spark, tables_dir), out)
    cells = _save(burn_shards(spark, shards).select("raster_id", "row", "col", "value"),
                  os.path.join(out, "sheet_cells"))
    write_sheet_rasters(cells, os.path.join(out, "rasters"))
    return cells


def _mosaic(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    import os

    from parcelgrid.plans.raster_job import _save, build_mosaic, export_shards
    from parcelgrid.plans.raster_job import rasterize_shards as burn_shards, registered_from_listings

    out = _job(spark, "mosaic", out_dir)
    shards = export_shards(layer(spark, tables_dir), out)
    cells = _save(burn_shards(spark, shards).select("raster_id", "row", "col", "value"),
                  os.path.join(out, "sheet_cells"))
    registered = registered_from_listings(read_table(spark, tables_dir, "folder_listings"))
    catalog = build_mosaic(registered, cells, os.path.join(out, "mosaic"))
    return out, catalog


def build_land_mosaic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register listed sheet rasters into one mosaic with metadata; returns the catalog."""
    return _mosaic(spark, tables_dir, out_dir)[1]


def merge_land_mosaic(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the mosaic, flatten it and overwrite its attribute table."""
    import os

    from parcelgrid.plans.raster_job import merge_mosaic

    out, _ = _mosaic(spark, tables_dir, out_dir)
    return merge_mosaic(spark, os.path.join(out, "mosaic"), os.path.join(out, "publish"))


def land_class_raster_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole raster path from the layer to cells per land class."""
    from parcelgrid.plans.raster_job import land_class_raster_job as job

    return job(layer(spark, tables_dir), _job(spark, "raster-job", out_dir))


def publish_land_mosaic(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """All results of the raster path, stored in a workspace: rows of each dataset."""
    import os

    from parcelgrid.config import job_dir
    from parcelgrid.plans.raster_job import publish_land_mosaic as publish

    stage = job_dir(spark, "land-mosaic")
    return publish(layer(spark, tables_dir), workspace or os.path.join(stage, "workspace"), stage)


def land_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected patches of one land class in the flattened mosaic."""
    from parcelgrid.operators.patches import land_patches as patches

    return patches(flat_cells(spark, tables_dir))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected areas within the map sheets that no usable parcel covers."""
    from parcelgrid.operators.patches import coverage_gaps as gaps

    return gaps(raster_cells(spark, tables_dir), read_table(spark, tables_dir, "map_sheets"))


def build_image_tiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coloured image tiles of the flattened mosaic for zooms 0 to 13, written as PNG files."""
    from parcelgrid.plans.image_job import image_tile_job

    classes = read_table(spark, tables_dir, "land_classes")
    return image_tile_job(flat_cells(spark, tables_dir), classes, _job(spark, "image-tiles", out_dir)).drop("path")


def land_change_raster_job(spark: SparkSession, tables_dir: str, old_date: str = "2025-01-01 00:00:00",
                           new_date: str = "2026-01-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Cells per old and new land class between two dates, with a raster of the changed cells."""
    from parcelgrid.plans.raster_job import land_change_job

    return land_change_job(layer(spark, tables_dir), old_date, new_date, _job(spark, "land-change", out_dir))
