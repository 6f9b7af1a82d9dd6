-- Each station-season beside the station's previous monitored season (Fahrenheit).
WITH s AS (
  SELECT year, station_id,
         CASE WHEN count(CASE WHEN month(date) IN (6, 7, 8) THEN 1 END) > 0
               AND count(CASE WHEN month(date) IN (6, 7, 8) THEN 1 END)
                   = count(CASE WHEN month(date) IN (6, 7, 8) THEN temp_f END)
              THEN max(CASE WHEN month(date) IN (6, 7, 8) THEN temp_f END) END AS summer_max
  FROM readings GROUP BY year, station_id),
c AS (
  SELECT *, CASE WHEN summer_max IS NULL THEN NULL WHEN summer_max < 72 THEN 'coldwater'
                 WHEN summer_max > 77 THEN 'warmwater' ELSE 'coolwater' END AS class
  FROM s),
p AS (
  SELECT station_id, year, class, summer_max,
         lag(year) OVER w AS prev_year, lag(class) OVER w AS prev_class,
         lag(summer_max) OVER w AS prev_summer_max
  FROM c WINDOW w AS (PARTITION BY station_id ORDER BY year))
SELECT *, class IS DISTINCT FROM prev_class AS changed FROM p WHERE prev_year IS NOT NULL
