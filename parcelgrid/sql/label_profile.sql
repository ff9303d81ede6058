-- label_profile: expected result written directly in DuckDB SQL over the source tables.
WITH forms AS (SELECT dlbm, count(*) AS n_rows, CASE WHEN regexp_full_match(translate(regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '０１２３４５６７８９', '0123456789') AS INTEGER) END AS value FROM land_parcels GROUP BY dlbm),
known AS (SELECT DISTINCT CASE WHEN regexp_full_match(translate(regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '０１２３４５６７８９', '0123456789') AS INTEGER) END AS kv FROM land_classes)
SELECT dlbm, n_rows, value, value IS NOT NULL AS valid,
       CASE WHEN value IS NULL THEN NULL ELSE value IN (SELECT kv FROM known WHERE kv IS NOT NULL) END AS known
FROM forms
