-- orphan_unit_codes: expected result written directly in DuckDB SQL over the source tables.
WITH cur AS (
  SELECT bsm, dlbm, zldwdm, sheet_id, updated_at, loaded_at, geometry
  FROM (SELECT *, row_number() OVER (PARTITION BY bsm ORDER BY updated_at DESC) AS rn FROM land_parcels)
  WHERE rn = 1
),
coded AS (SELECT bsm, zldwdm, regexp_replace(zldwdm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') AS code FROM cur)
SELECT bsm, zldwdm, code, CASE WHEN code IS NULL OR code = '' THEN 'missing' ELSE 'unknown' END AS reason
FROM coded WHERE code IS NULL OR code NOT IN (SELECT zldwdm FROM admin_units)
