-- build_overviews: expected result written directly in DuckDB SQL over the source tables.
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
ring_t AS (SELECT bsm, sheet_id, value, unnest(rings) AS ring FROM usable),
edge_i AS (SELECT bsm, sheet_id, value, ring, unnest(range(1, len(ring) + 1)) AS i FROM ring_t WHERE len(ring) > 0),
edges AS (
  SELECT bsm, sheet_id, value,
         (ring[i][1] + 180.0) / 0.00017166::DOUBLE AS ua, (90.0 - ring[i][2]) / 0.00017166::DOUBLE AS va,
         (ring[(i % len(ring)) + 1][1] + 180.0) / 0.00017166::DOUBLE AS ub, (90.0 - ring[(i % len(ring)) + 1][2]) / 0.00017166::DOUBLE AS vb
  FROM edge_i
),
xs AS (
  SELECT bsm, sheet_id, value, r, ua + (r + 0.5 - va) * (ub - ua) / (vb - va) AS x
  FROM (SELECT *, unnest(range(CAST(ceil(least(va, vb) - 0.5) AS BIGINT), CAST(ceil(greatest(va, vb) - 0.5) AS BIGINT))) AS r
        FROM edges WHERE va <> vb)
),
rowx AS (SELECT bsm, sheet_id, value, r, list(x) AS xl FROM xs GROUP BY bsm, sheet_id, value, r),
cand AS (
  SELECT bsm, sheet_id, value, r, xl,
         unnest(range(CAST(floor(list_min(xl)) AS BIGINT) - 1, CAST(ceil(list_max(xl)) AS BIGINT) + 1)) AS c
  FROM rowx
),
cover AS (
  SELECT bsm, sheet_id, value, r AS "row", c AS col FROM cand
  WHERE len(list_filter(xl, lambda x: x > c + 0.5)) % 2 = 1
),
sheet AS (SELECT sheet_id AS raster_id, "row", col, arg_max(value, bsm) AS value FROM cover GROUP BY sheet_id, "row", col),
flat AS (SELECT "row", col, arg_max(value, raster_id) AS value, count(*) AS n, count(DISTINCT value) AS nv
         FROM sheet GROUP BY "row", col),
ovr AS (
  SELECT  level, r AS "row", c AS col, value FROM (
    SELECT  level, r, c, value, row_number() OVER (PARTITION BY  level, r, c ORDER BY n DESC, value ASC) AS k
    FROM (SELECT  level, "row" >> level AS r, col >> level AS c, value, count(*) AS n
          FROM flat, (SELECT unnest([1, 2, 3]) AS level) GROUP BY ALL))
  WHERE k = 1
)
SELECT CAST(level AS INTEGER) AS level, "row", col, value FROM ovr
