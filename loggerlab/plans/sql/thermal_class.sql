-- Thermal class per station-season from the summer (June-August) maximum, Fahrenheit.
WITH s AS (
  SELECT year, station_id,
         CASE WHEN count(CASE WHEN month(date) IN (6, 7, 8) THEN 1 END) > 0
               AND count(CASE WHEN month(date) IN (6, 7, 8) THEN 1 END)
                   = count(CASE WHEN month(date) IN (6, 7, 8) THEN temp_f END)
              THEN max(CASE WHEN month(date) IN (6, 7, 8) THEN temp_f END) END AS summer_max
  FROM readings GROUP BY year, station_id)
SELECT year, station_id, summer_max,
       CASE WHEN summer_max IS NULL THEN NULL WHEN summer_max < 72 THEN 'coldwater'
            WHEN summer_max > 77 THEN 'warmwater' ELSE 'coolwater' END AS class
FROM s
