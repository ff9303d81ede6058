-- assign_tiles: expected result written directly in DuckDB SQL over the source tables.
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
),
feat AS (
  SELECT bsm, list_min(list_transform(flatten(rings), lambda p: p[1])) AS xmin, list_max(list_transform(flatten(rings), lambda p: p[1])) AS xmax,
         list_min(list_transform(flatten(rings), lambda p: p[2])) AS ymin, list_max(list_transform(flatten(rings), lambda p: p[2])) AS ymax,
         len(flatten(rings)) AS n_points
  FROM usable
),
fz AS (SELECT *, unnest(range(0, 20)) AS z FROM feat),
fzs AS (SELECT *, 360.0 / pow(2, z) AS s FROM fz),
fx AS (SELECT *, unnest(range(CAST(floor((xmin + 180.0) / s) AS BIGINT), CAST(floor((xmax + 180.0) / s) AS BIGINT) + 1)) AS x FROM fzs),
assigned AS (
  SELECT CAST(z AS INTEGER) AS z, x, unnest(range(CAST(floor((90.0 - ymax) / s) AS BIGINT), CAST(floor((90.0 - ymin) / s) AS BIGINT) + 1)) AS y,
         bsm, CAST(n_points AS INTEGER) AS n_points
  FROM fx
),
loads AS (SELECT z, x, y, CAST(sum(n_points) AS BIGINT) AS load, count(*) AS n_features FROM assigned GROUP BY z, x, y)
SELECT z, x, y, bsm, n_points FROM assigned
