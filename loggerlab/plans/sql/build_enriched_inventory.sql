-- Each inventory row with the sorted years of its station.
WITH y AS (
  SELECT station_id,
         string_agg(coalesce(CAST(year AS VARCHAR), 'NA'), ', ' ORDER BY year NULLS LAST) AS years_active
  FROM deployments GROUP BY station_id)
SELECT d.year, y.years_active, d.station_id, d.station_name, d.latitude, d.longitude,
       d.county, d.logger_sn, d.notes
FROM deployments d LEFT JOIN y ON d.station_id IS NOT DISTINCT FROM y.station_id
