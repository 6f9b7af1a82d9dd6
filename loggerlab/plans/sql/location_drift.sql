-- Inventory coordinates against each station-season's first reading position.
WITH p AS (
  SELECT year, station_id,
         first(latitude ORDER BY date_time NULLS LAST, reading_id) AS rlat,
         first(longitude ORDER BY date_time NULLS LAST, reading_id) AS rlng
  FROM readings WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY year, station_id),
j AS (
  SELECT d.year, d.station_id, d.latitude AS inv_lat, d.longitude AS inv_lng, p.rlat AS read_lat, p.rlng AS read_lng,
         2 * 6371 * asin(sqrt(least(1.0,
             pow(sin(radians(p.rlat - d.latitude) / 2), 2)
             + cos(radians(d.latitude)) * cos(radians(p.rlat)) * pow(sin(radians(p.rlng - d.longitude) / 2), 2)))) AS distance_km
  FROM deployments d JOIN p ON d.year = p.year AND d.station_id = p.station_id)
SELECT *, distance_km > 1 AS far FROM j
