-- Readings whose stored units disagree, or that lack one unit.
WITH x AS (
  SELECT reading_id, year, station_id, temp_c, temp_f,
         CAST(temp_c AS DECIMAL(12,4)) * 9 / 5 + 32 AS e,
         CASE WHEN temp_c IS NULL AND temp_f IS NOT NULL THEN 'missing_c'
              WHEN temp_f IS NULL AND temp_c IS NOT NULL THEN 'missing_f'
              WHEN temp_c IS NOT NULL AND temp_f IS NOT NULL
                   AND abs(CAST(temp_f AS DECIMAL(12,4)) - (CAST(temp_c AS DECIMAL(12,4)) * 9 / 5 + 32)) > 0.01
                THEN 'mismatch' END AS kind
  FROM readings)
SELECT reading_id, year, station_id, temp_c, temp_f, CAST(e AS DOUBLE) AS expected_f, kind,
       CASE WHEN kind = 'mismatch' THEN CAST(CAST(temp_f AS DECIMAL(12,4)) - e AS DOUBLE) END AS diff
FROM x WHERE kind IS NOT NULL
