"""Declared-schema readers for the parcel layer and its lookup tables.

Every table is read against the schema declared here.  A file whose column has
another type is rejected when the plan is built, instead of failing (or silently
converting values) halfway through a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RINGS = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
GEOMETRY = T.StructType([T.StructField("rings", RINGS)])
POLYGONS = T.ArrayType(RINGS)

LAND_PARCELS = T.StructType([
    T.StructField("bsm", T.LongType()),
    T.StructField("dlbm", T.StringType()),
    T.StructField("zldwdm", T.StringType()),
    T.StructField("sheet_id", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("geometry", GEOMETRY),
])

ADMIN_UNITS = T.StructType([
    T.StructField("zldwdm", T.StringType()),
    T.StructField("unit_name", T.StringType()),
    T.StructField("county_code", T.StringType()),
    T.StructField("unit_kind", T.StringType()),
])

LAND_CLASSES = T.StructType([
    T.StructField("dlbm", T.StringType()),
    T.StructField("dlmc", T.StringType()),
    T.StructField("group_code", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("color", T.StringType()),
])

FOLDER_LISTINGS = T.StructType([
    T.StructField("scan_no", T.IntegerType()),
    T.StructField("scanned_at", T.TimestampType()),
    T.StructField("folder", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

MAP_SHEETS = T.StructType([
    T.StructField("sheet_id", T.LongType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
])

SCHEMAS = {
    "land_parcels": LAND_PARCELS,
    "admin_units": ADMIN_UNITS,
    "land_classes": LAND_CLASSES,
    "folder_listings": FOLDER_LISTINGS,
    "map_sheets": MAP_SHEETS,
}


class SchemaMismatch(ValueError):
    """A stored table does not match the schema declared for it."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType))
    return dt


def check_schema(df: DataFrame, schema: T.StructType, what: str = "table") -> DataFrame:
    """Return ``df`` projected to ``schema``'s columns, or raise on a mismatch.

    Columns are matched by exact name; nullability is ignored; extra columns are
    dropped by the projection.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name!r}")
        elif _strip_nullability(actual[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name!r} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])


def read_declared(spark: SparkSession, path: str, schema: T.StructType, what: str | None = None) -> DataFrame:
    """Read a Parquet table and validate it against a declared schema."""
    return check_schema(spark.read.parquet(path), schema, what or path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables (``<tables_dir>/<name>.parquet``)."""
    return read_declared(spark, os.path.join(tables_dir, f"{name}.parquet"), SCHEMAS[name], name)
