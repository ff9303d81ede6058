"""The raster path: export shards, rasterize each sheet, mosaic, flatten, count.

Every stage hands the next a table written to the job folder (Parquet for
cells and catalogs, shapefile shards and GeoTIFF blocks for the exchange
formats).  Written tables cut the lineage, survive the loss of executors and
are read by several later steps without recomputing the rasterization.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelgrid.config import GRID, MAX_LEVEL, TASK_BYTES, Grid, task_count
from parcelgrid.operators import files as FL
from parcelgrid.operators import layer as L
from parcelgrid.operators import mosaic as M
from parcelgrid.operators.rasterize import partition_spans, polygon_spans, rasterize, span_cells
from parcelgrid.sources import geotiff, shapefile


def _save(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write (replacing) a Parquet table and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def export_shards(layer: DataFrame, out_dir: str, extent=None) -> str:
    """Export the current layer to one shapefile shard per map sheet; returns their folder.

    The current parcels are stored as ``current_parcels``, and those that are
    unusable as ``quarantine`` with their reason instead of stopping the
    export.  Each run has a shard folder of its own, so a map tool that opens it
    sees no sheet of an earlier run; ``shard_sets`` lists those of the last one.
    """
    spark = layer.sparkSession
    current = _save(L.current_versions(layer), os.path.join(out_dir, "current_parcels"))
    _save(L.quarantine(current), os.path.join(out_dir, "quarantine"))
    folder = new_run(os.path.join(out_dir, "shards"))
    sets = shapefile.write_shards(L.export_records(current, extent), folder, shard_by="sheet_id", srid=GRID.srid)
    rows = [(folder, s["shard"], s["n_records"]) for s in sets]
    _save(spark.createDataFrame(rows, "folder string, shard string, n_records long"), os.path.join(out_dir, "shard_sets"))
    return folder


def rasterize_shards(spark: SparkSession, shards_dir: str, grid: Grid = GRID) -> DataFrame:
    """Burn each shard into its own raster (raster_id = sheet), holes solid.

    Shards are stamped with the grid's coordinate system; each ring of a
    record is a solid polygon, and the record with the highest code wins.
    """
    records = L.define_crs(shapefile.read_shards(spark, shards_dir), grid.srid)
    feats = records.select("sheet_id", "bsm", "value", F.flatten("polygons").alias("rings"))
    size = sum(os.path.getsize(path) for path in shapefile.shard_files(shards_dir))
    return rasterize(feats, grid, by="sheet_id", holes="fill", tasks=max(task_count(spark), -(-size // TASK_BYTES)))


def new_run(folder: str) -> str:
    """A folder for the raster blocks of one run, so that a rerun never reads those of an earlier one."""
    return os.path.join(folder, f"run-{uuid.uuid4().hex[:12]}")


def write_sheet_rasters(cells: DataFrame, raster_dir: str, grid: Grid = GRID) -> tuple[str, DataFrame]:
    """Write level-0 GeoTIFF blocks for every raster.

    Returns the folder of this run's blocks and the list of its files, which
    is also stored, replacing the last one, at ``<raster_dir>_files``.
    """
    folder = new_run(raster_dir)
    files = geotiff.write_rasters(cells.select("raster_id", F.lit(0).alias("level"), "row", "col", "value"),
                                  folder, grid)
    return folder, _save(files, raster_dir + "_files")


def raster_round_trip(cells: DataFrame, raster_dir: str, grid: Grid = GRID) -> DataFrame:
    """Write rasters as GeoTIFF blocks, read the folder back and compare per raster.

    ``cells`` holds ``raster_id, row, col, value``.  Returns ``raster_id,
    n_written, n_read, n_mismatched``: source cells, cells read back, and cells
    missing, extra or with another value.  A published image set that loses or
    alters cells shows up here before it is served.
    """
    spark = cells.sparkSession
    source = _save(cells.select("raster_id", "row", "col", "value"), raster_dir + "_source")
    folder, _ = write_sheet_rasters(source, raster_dir, grid)
    back = geotiff.read_rasters(spark, folder, grid).where(F.col("level") == 0).drop("level")
    both = source.alias("s").join(back.alias("b"), ["raster_id", "row", "col"], "full_outer")
    differs = F.col("s.value").isNull() | F.col("b.value").isNull() | (F.col("s.value") != F.col("b.value"))
    return both.groupBy("raster_id").agg(
        F.count("s.value").alias("n_written"),
        F.count("b.value").alias("n_read"),
        F.sum(F.when(differs, 1).otherwise(0)).cast("long").alias("n_mismatched"),
    )


def build_mosaic(registered: DataFrame, cells: DataFrame, out_dir: str, grid: Grid = GRID,
                 max_level: int = MAX_LEVEL) -> DataFrame:
    """Create a mosaic from registered rasters and write its metadata.

    ``registered`` lists ``path, scan_no, raster_id``; ``cells`` holds the
    cells of every raster id.  Writes the source cells, per-raster pyramids,
    overviews of the flattened mosaic, cell-size ranges, the boundary, exact
    statistics and the catalog; returns the catalog (one row per
    registered path; rasters without cells have ``n_cells = 0``).
    """
    ids = registered.where(F.col("raster_id").isNotNull()).select("raster_id").distinct()
    mosaic_cells = _save(cells.join(ids, "raster_id", "left_semi").select("raster_id", "row", "col", "value"),
                         os.path.join(out_dir, "cells"))
    stats = M.statistics(mosaic_cells)
    foot = M.catalog(mosaic_cells, grid).select("raster_id", "row_min", "row_max", "col_min", "col_max")
    catalog = registered.select("path", "scan_no", "raster_id").join(
        foot.join(stats, "raster_id"), "raster_id", "left"
    ).select(
        "path", F.col("scan_no").cast("int"), F.col("raster_id").cast("long"),
        F.lit(grid.srid).cast("int").alias("srid"), F.lit(grid.cell_size).alias("cell_size"),
        "row_min", "row_max", "col_min", "col_max",
        F.coalesce(F.col("n_cells"), F.lit(0)).cast("long").alias("n_cells"),
        "min_value", "max_value", "mean_value", "std_value",
    )
    catalog = _save(catalog, os.path.join(out_dir, "catalog"))
    fp = catalog.where(F.col("raster_id").isNotNull()).dropDuplicates(["raster_id"])
    _save(M.cell_size_ranges(fp, grid, max_level), os.path.join(out_dir, "cell_size_ranges"))
    _save(M.boundary(fp), os.path.join(out_dir, "boundary"))
    _save(M.pyramids(mosaic_cells, max_level), os.path.join(out_dir, "pyramids"), ["level"])
    _save(M.overviews(M.flatten(mosaic_cells), max_level), os.path.join(out_dir, "overviews"), ["level"])
    return catalog


def merge_mosaic(spark: SparkSession, mosaic_dir: str, out_dir: str, grid: Grid = GRID) -> DataFrame:
    """Flatten a mosaic into one raster and (re)build its attribute table.

    The flattened raster is written as cells and as GeoTIFF blocks; the
    attribute table at ``<out_dir>/attribute_table`` is overwritten, so a rerun
    replaces it instead of adding rows.
    """
    cells = spark.read.parquet(os.path.join(mosaic_dir, "cells"))
    flat = _save(M.flatten(cells).select("raster_id", "row", "col", "value"), os.path.join(out_dir, "flat"))
    write_sheet_rasters(flat, os.path.join(out_dir, "flat_tif"), grid)
    return _save(M.attribute_table(flat), os.path.join(out_dir, "attribute_table"))


def registered_from_listings(listings: DataFrame) -> DataFrame:
    """Paths a mosaic registers from folder scans, each once at its first scan."""
    return FL.first_registrations(FL.mosaic_inputs(listings)).select("path", "scan_no", "raster_id")


def registered_from_files(files: DataFrame) -> DataFrame:
    """Each raster written by this job registers once (level-0 blocks per raster)."""
    return files.where(F.col("level") == 0).groupBy("raster_id").agg(F.min("path").alias("path")).select(
        "path", F.lit(1).alias("scan_no"), "raster_id")


def land_class_raster_job(layer: DataFrame, out_dir: str, grid: Grid = GRID) -> DataFrame:
    """The whole raster path from the parcel layer to the attribute table."""
    spark = layer.sparkSession
    shards = export_shards(layer, out_dir)
    cells = _save(rasterize_shards(spark, shards, grid)
                  .select("raster_id", "row", "col", "value"), os.path.join(out_dir, "sheet_cells"))
    folder, files = write_sheet_rasters(cells, os.path.join(out_dir, "rasters"), grid)
    # The mosaic loads the raster files themselves, as a mosaic of a raster folder does.
    loaded = geotiff.read_rasters(spark, folder, grid).where(F.col("level") == 0)
    build_mosaic(registered_from_files(files), loaded.drop("level"), os.path.join(out_dir, "mosaic"), grid)
    return merge_mosaic(spark, os.path.join(out_dir, "mosaic"), os.path.join(out_dir, "publish"), grid)


def versions_at(layer: DataFrame, dates: dict[str, str]) -> DataFrame:
    """The record of each parcel that is current at each of some dates, once for all dates it holds at.

    ``dates`` maps the names of boolean columns, which tell the dates apart, to
    times in UTC.  One pass over the layer finds the records of all dates.
    """
    record = F.struct(*layer.columns)
    edited = {name: F.when(F.col("updated_at") <= F.lit(f"{date}+00:00").cast("timestamp"), F.col("updated_at")) for name, date in dates.items()}
    latest = layer.groupBy("bsm").agg(*[F.max_by(record, at).alias(name) for name, at in edited.items()])
    marks = lambda own: [F.coalesce(F.col(name)["updated_at"] == F.col(own)["updated_at"], F.lit(False)).alias(name) for name in dates]
    each = F.array(*[F.struct(F.col(own).alias("record"), *marks(own)) for own in dates])
    # A record that holds at several dates comes up for each of them; the first is kept.
    names = list(dates)
    first = F.filter(each, lambda r, i: r["record"].isNotNull() & (F.array_position(F.array(*[r[n] for n in names]), True) == i + 1))
    return latest.select(F.explode(first).alias("r")).select("r.record.*", *[f"r.{n}" for n in names])


def land_change_job(layer: DataFrame, old_date: str, new_date: str, out_dir: str, grid: Grid = GRID) -> DataFrame:
    """Cells per land class at an old and at a new date: ``old_value, new_value, n_cells``.

    Parcels that did not change are rasterized once, and one pass over the
    covered cells settles who wins them at either date.  The cells that differ
    are stored as the table ``change_raster`` with both values; a value is null
    where nothing covers the cell at that date.  A rerun replaces it.
    """
    usable = L.usable_parcels(versions_at(layer.select("bsm", "dlbm", "updated_at", "geometry"), {"in_old": old_date, "in_new": new_date}))
    cells = span_cells(partition_spans(polygon_spans(usable, ["bsm", "value", "in_old", "in_new"], grid)))
    winner = lambda date: F.max_by("value", F.when(F.col(date), F.col("bsm"))).cast("int")
    settled = cells.groupBy("row", "blk", "col").agg(winner("in_old").alias("old_value"), winner("in_new").alias("new_value"))
    compared = _save(settled.drop("blk"), os.path.join(out_dir, "compared_rasters"))
    _save(compared.where(~F.col("old_value").eqNullSafe(F.col("new_value"))), os.path.join(out_dir, "change_raster"))
    return compared.groupBy("old_value", "new_value").agg(F.count("*").alias("n_cells"))


def publish_land_mosaic(layer: DataFrame, workspace: str, stage_dir: str, grid: Grid = GRID, max_level: int = MAX_LEVEL) -> DataFrame:
    """Store all results of the raster path in a workspace; returns ``dataset, n_rows`` as read back.

    Each dataset is the Parquet table ``<workspace>/<dataset>.parquet`` and
    replaces that of an earlier run; nothing else in the workspace is touched.
    All results are first made below ``stage_dir``, so a run that fails on the
    way leaves the earlier ones whole.
    """
    spark = layer.sparkSession
    staged = lambda df, name: _save(df, os.path.join(stage_dir, "results", name))
    records = shapefile.read_shards(spark, export_shards(layer, stage_dir)).select("sheet_id", "bsm", "updated_at", "value", "polygons")
    results = {
        "quarantine": spark.read.parquet(os.path.join(stage_dir, "quarantine")),
        "shards": staged(records, "shards"),
    }
    features = results["shards"].select("sheet_id", "bsm", "value", F.flatten("polygons").alias("rings"))
    cells = staged(rasterize(features, grid, by="sheet_id", holes="fill").select("raster_id", "row", "col", "value"), "rasters")
    flat = staged(M.flatten(cells).select("raster_id", "row", "col", "value"), "flattened")
    catalog = staged(M.catalog(cells, grid), "catalog")
    results |= {"rasters": cells, "flattened": flat, "catalog": catalog} | {name: staged(df, name) for name, df in {
        "cell_sizes": M.cell_size_ranges(catalog, grid, max_level),
        "boundary": M.boundary(catalog),
        "pyramids": M.pyramids(cells, max_level),
        "overviews": M.overviews(flat, max_level),
        "statistics": M.statistics(cells),
        "mosaic_statistics": M.estimate_statistics(features, grid, by="sheet_id", holes="fill"),
        "attributes": M.attribute_table(flat),
    }.items()}
    counts = [_save(df, os.path.join(workspace, f"{name}.parquet")).agg(F.lit(name).alias("dataset"), F.count("*").alias("n_rows"))
              for name, df in results.items()]
    return reduce(DataFrame.union, counts)
