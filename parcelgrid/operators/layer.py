"""Layer-level operators: versions, projection, extent, coordinate system, merge.

These are narrow transformations except ``current_versions``, whose single
shuffle is keyed by the parcel code with map-side combining, so repeated copies
of a record collapse before they leave their task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelgrid.config import GRID
from parcelgrid.functions import geometry as G
from parcelgrid.functions.labels import class_value, label_problem

Extent = tuple[float, float, float, float]


def current_versions(layer: DataFrame, key: str = "bsm", version: str = "updated_at") -> DataFrame:
    """Keep, for each key, the record with the latest version time.

    Rows equal in key and version are copies of one record and give one row;
    arrival order plays no part.  ``max_by`` aggregates partially on the map
    side, so a key repeated across many rows is reduced to one row per task
    before the shuffle.
    """
    columns = layer.columns
    return (
        layer.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(version)).alias("_r"))
        .select(*[F.col("_r")[c].alias(c) for c in columns])
    )


def version_history(layer: DataFrame) -> DataFrame:
    """Every version of each parcel, with the times it held and was shown.

    A version holds from ``updated_at`` until ``valid_to``, the next edit, and
    the layer shows it from ``loaded_at`` until ``shown_to``, the first arrival
    of any later version.  Both ends are null for the last version.  A version
    that arrived after a later one was never shown; its ``shown_to`` does not
    exceed its ``loaded_at``.

    Copies collapse on the map side.  Only times are sorted by parcel; whole
    records move once, to the task that holds their version.
    """
    key = ["bsm", "updated_at"]
    columns = [c for c in layer.columns if c not in key]
    versions = layer.groupBy(*key).agg(F.min_by(F.struct(*columns), "loaded_at").alias("_r")).select(*key, "_r.*")
    later = Window.partitionBy("bsm").orderBy(F.desc("updated_at"))
    times = layer.groupBy(*key).agg(F.min("loaded_at").alias("_loaded")).select(
        *key, F.lag("updated_at").over(later).alias("valid_to"),
        F.min("_loaded").over(later.rowsBetween(Window.unboundedPreceding, -1)).alias("shown_to"))
    return versions.join(times, key)


def read_features(layer: DataFrame, id_col: str = "bsm", srid: int = GRID.srid) -> DataFrame:
    """Normalise a parcel layer into features with bounding box and counts.

    ``fid`` is the id column, ``rings`` the geometry's ring list (null without a
    geometry), the bounding box spans all points (null when there are none) and
    ``srid`` is stamped on every row.  Every row is kept and no coordinate
    changes.
    """
    rings = F.col("geometry.rings")
    others = [c for c in layer.columns if c not in (id_col, "geometry")]
    return layer.select(
        F.col(id_col).alias("fid"),
        *[F.col(c) for c in others],
        rings.alias("rings"),
        G.x_min(rings).alias("xmin"),
        G.y_min(rings).alias("ymin"),
        G.x_max(rings).alias("xmax"),
        G.y_max(rings).alias("ymax"),
        G.n_rings(rings).alias("n_rings"),
        G.n_points(rings).alias("n_points"),
        F.lit(srid).cast("int").alias("srid"),
    )


def select_fields(layer: DataFrame, fields: Sequence[str] = ("dlbm",),
                  id_col: str = "bsm", geometry_col: str = "geometry") -> DataFrame:
    """Project to the id, the requested fields in order, then the geometry.

    Asking again for the id or geometry does not repeat them; an unknown name
    is an error.  Names match exactly, case included.
    """
    present = set(layer.columns)
    missing = [f for f in fields if f not in present]
    if missing:
        raise ValueError(f"no such column(s): {', '.join(missing)}")
    chosen: list[str] = []
    for f in fields:
        if f not in (id_col, geometry_col) and f not in chosen:
            chosen.append(f)
    return layer.select(id_col, *chosen, geometry_col)


def extent_predicate(extent: Extent, rings: Column | None = None) -> Column:
    """True when the bounding box of all points meets ``extent``, touching included."""
    xmin, ymin, xmax, ymax = extent
    r = F.col("geometry.rings") if rings is None else rings
    return (
        (G.x_max(r) >= xmin) & (G.x_min(r) <= xmax)
        & (G.y_max(r) >= ymin) & (G.y_min(r) <= ymax)
    )


def filter_extent(layer: DataFrame, extent: Extent | None) -> DataFrame:
    """Keep rows whose geometry's bounding box meets the extent; clip nothing.

    An empty extent keeps every row, geometry or not.  When the layer carries
    plain ``xmin``..``ymax`` columns (as features do), the comparisons run on
    them so that Parquet row-group statistics can skip data.
    """
    if not extent:
        return layer
    xmin, ymin, xmax, ymax = extent
    if {"xmin", "ymin", "xmax", "ymax"} <= set(layer.columns):
        return layer.where(
            (F.col("xmax") >= xmin) & (F.col("xmin") <= xmax)
            & (F.col("ymax") >= ymin) & (F.col("ymin") <= ymax)
        )
    return layer.where(F.coalesce(extent_predicate(extent), F.lit(False)))


def define_crs(layer: DataFrame, srid: int = GRID.srid) -> DataFrame:
    """Stamp a coordinate system code on every row; coordinates are untouched."""
    return layer.withColumn("srid", F.lit(srid).cast("int"))


def merge_features(*layers: DataFrame) -> DataFrame:
    """Union layers by column name, keeping every row (UNION ALL).

    A column missing from a layer is null in its rows.  Layers whose
    coordinate systems differ, or that give one column two types, are rejected
    before any data moves; no value is converted.
    """
    if len(layers) < 2:
        raise ValueError("merge_features needs at least two layers")
    types: dict[str, object] = {}
    for layer in layers:
        for field in layer.schema.fields:
            seen = types.setdefault(field.name, field.dataType)
            if seen != field.dataType:
                raise TypeError(
                    f"column {field.name!r} is {seen.simpleString()} in one layer "
                    f"and {field.dataType.simpleString()} in another"
                )
    stamped = [layer.select(F.col("srid").cast("int").alias("srid")) for layer in layers if "srid" in layer.columns]
    if len(stamped) > 1:
        codes = stamped[0]
        for other in stamped[1:]:
            codes = codes.union(other)
        # At most two distinct codes are fetched: enough to tell one from many.
        distinct = [r.srid for r in codes.where(F.col("srid").isNotNull()).distinct().limit(2).collect()]
        if len(distinct) > 1:
            raise ValueError(f"layers have different coordinate systems: {sorted(distinct)}")
    merged = layers[0]
    for layer in layers[1:]:
        merged = merged.unionByName(layer, allowMissingColumns=True)
    return merged


def usable_condition(rings: Column | None = None, value: Column | None = None) -> Column:
    """Usable: valid label, a geometry with at least one ring, all points in range."""
    r = F.col("geometry.rings") if rings is None else rings
    v = class_value("dlbm") if value is None else value
    return (
        v.isNotNull() & r.isNotNull() & (F.size(r) > 0)
        & F.coalesce(G.in_lonlat_range(r), F.lit(False))
    )


def usable_parcels(current: DataFrame) -> DataFrame:
    """Current parcels that can be exported, with ``value`` and ``rings`` columns."""
    return (
        current.withColumn("value", class_value("dlbm"))
        .withColumn("rings", F.col("geometry.rings"))
        .where(usable_condition(F.col("rings"), F.col("value")))
    )


def unusable_reason(value: Column | None = None) -> Column:
    """Why a current parcel cannot be exported, or null when it can."""
    r = F.col("geometry.rings")
    problem = label_problem("dlbm")
    return (
        F.when(problem.isNotNull(), F.concat(F.lit("label_"), problem))
        .when(F.col("geometry").isNull() | r.isNull(), F.lit("no_geometry"))
        .when(F.size(r) == 0, F.lit("no_rings"))
        .when(~F.coalesce(G.in_lonlat_range(r), F.lit(False)), F.lit("out_of_range"))
    )


def export_records(current: DataFrame, extent: Extent | None = None) -> DataFrame:
    """Export rows: integer label and one single-ring polygon per ring.

    Each ring becomes its own polygon in ring order, points unchanged, so holes
    become solid parts.  With an extent, a usable parcel is kept when its
    bounding box meets it.
    """
    usable = usable_parcels(current)
    if extent:
        usable = usable.where(extent_predicate(extent, F.col("rings")))
    return usable.select(
        "sheet_id", "bsm", "updated_at", F.col("value").cast("int").alias("value"),
        F.transform(F.col("rings"), lambda ring: F.array(ring)).alias("polygons"),
    )


def quarantine(current: DataFrame) -> DataFrame:
    """Current parcels that cannot be exported, with the reason."""
    return current.withColumn("reason", unusable_reason()).where(F.col("reason").isNotNull())
