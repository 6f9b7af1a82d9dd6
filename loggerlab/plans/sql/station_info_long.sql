-- Each enriched inventory row as nine name/value text rows.
WITH y AS (
  SELECT station_id,
         string_agg(coalesce(CAST(year AS VARCHAR), 'NA'), ', ' ORDER BY year NULLS LAST) AS years_active
  FROM deployments GROUP BY station_id),
e AS (
  SELECT d.*, y.years_active
  FROM deployments d LEFT JOIN y ON d.station_id IS NOT DISTINCT FROM y.station_id)
SELECT year, station_id, CAST(p.position AS INTEGER) AS position, p.name,
       CASE p.position
         WHEN 1 THEN CAST(year AS VARCHAR)
         WHEN 2 THEN years_active
         WHEN 3 THEN CAST(station_id AS VARCHAR)
         WHEN 4 THEN station_name
         WHEN 5 THEN regexp_replace(CAST(CAST(latitude AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', '')
         WHEN 6 THEN regexp_replace(CAST(CAST(longitude AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', '')
         WHEN 7 THEN county
         WHEN 8 THEN logger_sn
         WHEN 9 THEN notes
       END AS value
FROM e CROSS JOIN (VALUES (1, 'year'), (2, 'years_active'), (3, 'station_id'), (4, 'station_name'),
                          (5, 'latitude'), (6, 'longitude'), (7, 'county'), (8, 'logger_sn'),
                          (9, 'notes')) AS p(position, name)
