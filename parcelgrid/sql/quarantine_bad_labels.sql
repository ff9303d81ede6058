-- quarantine_bad_labels: expected result written directly in DuckDB SQL over the source tables.
WITH cur AS (
  SELECT bsm, dlbm, zldwdm, sheet_id, updated_at, loaded_at, geometry
  FROM (SELECT *, row_number() OVER (PARTITION BY bsm ORDER BY updated_at DESC) AS rn FROM land_parcels)
  WHERE rn = 1
)
SELECT bsm, updated_at, dlbm, zldwdm, sheet_id,
       CASE WHEN dlbm IS NULL THEN 'null' WHEN regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g') = '' THEN 'empty' ELSE 'not_integer' END AS reason
FROM cur WHERE (CASE WHEN regexp_full_match(translate(regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '０１２３４５６７８９', '0123456789') AS INTEGER) END) IS NULL
