-- Readings whose brook trout band differs between the units.
WITH b AS (
  SELECT reading_id, year, station_id, temp_c, temp_f,
         CASE WHEN temp_f >= 32 AND temp_f < 52 THEN 'too_cold'
              WHEN temp_f >= 52 AND temp_f < 61 THEN 'optimal'
              WHEN temp_f >= 61 AND temp_f < 72 THEN 'acceptable'
              WHEN temp_f >= 72 AND temp_f < 100 THEN 'too_hot' END AS band_f,
         CASE WHEN temp_c >= 0.0 AND temp_c < 11.1 THEN 'too_cold'
              WHEN temp_c >= 11.1 AND temp_c < 16.1 THEN 'optimal'
              WHEN temp_c >= 16.1 AND temp_c < 22.2 THEN 'acceptable'
              WHEN temp_c >= 22.2 AND temp_c < 37.8 THEN 'too_hot' END AS band_c
  FROM readings)
SELECT * FROM b WHERE band_f IS DISTINCT FROM band_c
