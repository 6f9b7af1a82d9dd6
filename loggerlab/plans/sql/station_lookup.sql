-- The enriched rows of the first station of the latest season.
WITH y AS (
  SELECT station_id,
         string_agg(coalesce(CAST(year AS VARCHAR), 'NA'), ', ' ORDER BY year NULLS LAST) AS years_active
  FROM deployments GROUP BY station_id),
p AS (
  SELECT max(year) AS year FROM deployments),
s AS (
  SELECT min(station_id) AS station_id FROM deployments WHERE year = (SELECT year FROM p))
SELECT d.year, y.years_active, d.station_id, d.station_name, d.latitude, d.longitude,
       d.county, d.logger_sn, d.notes
FROM deployments d LEFT JOIN y ON d.station_id IS NOT DISTINCT FROM y.station_id
WHERE d.year = (SELECT year FROM p) AND d.station_id = (SELECT station_id FROM s)
