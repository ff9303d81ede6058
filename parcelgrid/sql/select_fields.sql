-- select_fields: expected result written directly in DuckDB SQL over the source tables.
SELECT bsm, dlbm, geometry FROM land_parcels
