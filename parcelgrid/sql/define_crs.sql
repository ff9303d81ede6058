-- define_crs: expected result written directly in DuckDB SQL over the source tables.
SELECT bsm, updated_at, CAST(4610 AS INTEGER) AS srid, geometry FROM land_parcels
