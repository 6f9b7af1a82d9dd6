-- Readings per brook trout band (Fahrenheit) and their share of the station-season.
WITH b AS (
  SELECT year, station_id,
         CASE WHEN temp_f >= 32 AND temp_f < 52 THEN 'too_cold'
              WHEN temp_f >= 52 AND temp_f < 61 THEN 'optimal'
              WHEN temp_f >= 61 AND temp_f < 72 THEN 'acceptable'
              WHEN temp_f >= 72 AND temp_f < 100 THEN 'too_hot' END AS band
  FROM readings)
SELECT year, station_id, band, count(*) AS n_readings,
       count(*) / sum(count(*)) OVER (PARTITION BY year, station_id) AS share
FROM b
GROUP BY year, station_id, band
