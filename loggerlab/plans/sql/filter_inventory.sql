-- Text rows whose name contains 'creek' and whose county contains 'county', ignoring case.
WITH t AS (
  SELECT CAST(year AS VARCHAR) AS year, CAST(station_id AS VARCHAR) AS station_id, station_name,
         regexp_replace(CAST(CAST(latitude AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', '') AS latitude,
         regexp_replace(CAST(CAST(longitude AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', '') AS longitude,
         county, logger_sn, notes
  FROM deployments)
SELECT * FROM t
WHERE coalesce(contains(lower(station_name), 'creek'), false)
  AND coalesce(contains(lower(county), 'county'), false)
