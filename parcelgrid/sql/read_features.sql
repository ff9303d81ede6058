-- read_features: expected result written directly in DuckDB SQL over the source tables.
SELECT bsm AS fid, updated_at, loaded_at, dlbm, zldwdm, sheet_id, geometry.rings AS rings,
  list_min(list_transform(flatten(geometry.rings), lambda p: p[1])) AS xmin, list_min(list_transform(flatten(geometry.rings), lambda p: p[2])) AS ymin,
  list_max(list_transform(flatten(geometry.rings), lambda p: p[1])) AS xmax, list_max(list_transform(flatten(geometry.rings), lambda p: p[2])) AS ymax,
  CAST(coalesce(len(geometry.rings), 0) AS INTEGER) AS n_rings, CAST(coalesce(len(flatten(geometry.rings)), 0) AS INTEGER) AS n_points,
  CAST(4610 AS INTEGER) AS srid
FROM land_parcels
