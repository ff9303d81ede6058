-- class_extents: expected result written directly in DuckDB SQL over the source tables.
WITH cur AS (
  SELECT bsm, dlbm, zldwdm, sheet_id, updated_at, loaded_at, geometry
  FROM (SELECT *, row_number() OVER (PARTITION BY bsm ORDER BY updated_at DESC) AS rn FROM land_parcels)
  WHERE rn = 1
),
lab AS (SELECT *, CASE WHEN regexp_full_match(translate(regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '０１２３４５６７８９', '0123456789') AS INTEGER) END AS value FROM cur),
usable AS (
  SELECT bsm, sheet_id, zldwdm, updated_at, value, geometry.rings AS rings FROM lab
  WHERE value IS NOT NULL AND geometry IS NOT NULL AND geometry.rings IS NOT NULL AND len(geometry.rings) > 0
    AND coalesce(list_bool_and(list_transform(flatten(geometry.rings),
        lambda p: p[1] BETWEEN -180 AND 180 AND p[2] BETWEEN -90 AND 90)), true)
)
SELECT value, count(*) AS n_parcels,
       min(list_min(list_transform(flatten(rings), lambda p: p[1]))) AS xmin, min(list_min(list_transform(flatten(rings), lambda p: p[2]))) AS ymin,
       max(list_max(list_transform(flatten(rings), lambda p: p[1]))) AS xmax, max(list_max(list_transform(flatten(rings), lambda p: p[2]))) AS ymax
FROM usable GROUP BY value
