-- class_code: expected result written directly in DuckDB SQL over the source tables.
SELECT bsm, updated_at, dlbm, CASE WHEN regexp_full_match(translate(regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '０１２３４５６７８９', '0123456789') AS INTEGER) END AS value, (CASE WHEN regexp_full_match(translate(regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '０１２３４５６７８９', '0123456789'), '[+-]?[0-9]+') THEN TRY_CAST(translate(regexp_replace(dlbm, '^[\s\x{3000}\x{00A0}]+|[\s\x{3000}\x{00A0}]+$', '', 'g'), '０１２３４５６７８９', '0123456789') AS INTEGER) END) IS NOT NULL AS valid FROM land_parcels
