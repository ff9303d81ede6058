"""Helpers to compare Spark results with DuckDB results."""

import datetime
import math

import duckdb

TABLES = ("land_parcels", "admin_units", "land_classes", "folder_listings", "map_sheets")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(spark_rows, duck_rows, name):
    assert len(spark_rows) == len(duck_rows), f"{name}: {len(spark_rows)} rows vs {len(duck_rows)} expected"
    for a, b in zip(spark_rows, duck_rows):
        assert a == b, f"{name}: first difference\n spark: {a}\n duckdb: {b}"
