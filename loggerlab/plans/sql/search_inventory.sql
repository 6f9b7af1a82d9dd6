-- Text rows where 'creek' and '44' each occur in some column, ignoring case.
WITH t AS (
  SELECT CAST(year AS VARCHAR) AS year, CAST(station_id AS VARCHAR) AS station_id, station_name,
         regexp_replace(CAST(CAST(latitude AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', '') AS latitude,
         regexp_replace(CAST(CAST(longitude AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', '') AS longitude,
         county, logger_sn, notes
  FROM deployments)
SELECT * FROM t
WHERE coalesce(contains(lower(year), 'creek') OR contains(lower(station_id), 'creek')
               OR contains(lower(station_name), 'creek') OR contains(lower(latitude), 'creek')
               OR contains(lower(longitude), 'creek') OR contains(lower(county), 'creek')
               OR contains(lower(logger_sn), 'creek') OR contains(lower(notes), 'creek'), false)
  AND coalesce(contains(lower(year), '44') OR contains(lower(station_id), '44')
               OR contains(lower(station_name), '44') OR contains(lower(latitude), '44')
               OR contains(lower(longitude), '44') OR contains(lower(county), '44')
               OR contains(lower(logger_sn), '44') OR contains(lower(notes), '44'), false)
