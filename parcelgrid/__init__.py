"""parcelgrid: distributed map preparation for large labelled-polygon layers.

The library turns a land-parcel layer (one row per polygon, with a land-class
label) into map-ready data with Spark DataFrame jobs:

* ``operators``  – DataFrame -> DataFrame steps: layer cleaning, label codes,
  geometry checks, scanline rasterization, mosaics, pyramids and tiling.
* ``functions``  – Column expressions for labels and ring geometry.
* ``sources``    – readers and writers: declared-schema Parquet layers,
  shapefile shards, GeoTIFF rasters and Mapbox vector tiles.
* ``plans``      – end-to-end raster and vector-tile jobs.
* ``streaming``  – Structured Streaming versions of the maintenance jobs.
* ``queries``    – one ``(spark, tables_dir)`` entry per published query.
"""

from parcelgrid.config import GRID, SCHEME, Grid, TileScheme

__all__ = ["GRID", "SCHEME", "Grid", "TileScheme"]
