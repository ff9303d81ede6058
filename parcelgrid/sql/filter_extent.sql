-- filter_extent: expected result written directly in DuckDB SQL over the source tables.
SELECT * FROM land_parcels
WHERE geometry IS NOT NULL AND len(flatten(geometry.rings)) > 0
  AND list_max(list_transform(flatten(geometry.rings), lambda p: p[1])) >= 101.05
  AND list_min(list_transform(flatten(geometry.rings), lambda p: p[1])) <= 101.25
  AND list_max(list_transform(flatten(geometry.rings), lambda p: p[2])) >= 39.80
  AND list_min(list_transform(flatten(geometry.rings), lambda p: p[2])) <= 39.95
