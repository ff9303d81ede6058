-- parcel_history: expected result written directly in DuckDB SQL over the source tables.
WITH versions AS (SELECT DISTINCT ON (bsm, updated_at) * FROM land_parcels)
SELECT bsm, updated_at,
       (SELECT min(l.updated_at) FROM versions l WHERE l.bsm = v.bsm AND l.updated_at > v.updated_at) AS valid_to,
       loaded_at,
       (SELECT min(l.loaded_at) FROM versions l WHERE l.bsm = v.bsm AND l.updated_at > v.updated_at) AS shown_to,
       dlbm, zldwdm, sheet_id, geometry
FROM versions v
