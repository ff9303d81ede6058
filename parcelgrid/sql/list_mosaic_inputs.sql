-- list_mosaic_inputs: expected result written directly in DuckDB SQL over the source tables.
WITH inputs AS (
  SELECT scan_no, folder, path, length, modified_at,
         substr(path, length(folder) + 2) AS name
  FROM folder_listings
  WHERE starts_with(path, folder || '/') AND NOT contains(substr(path, length(folder) + 2), '/')
)
SELECT scan_no, folder, path, CASE WHEN regexp_full_match(name, 'r[0-9]+\.tif') THEN TRY_CAST(regexp_extract(name, '^r([0-9]+)\.tif$', 1) AS BIGINT) END AS raster_id
FROM inputs WHERE suffix(name, '.tif')
