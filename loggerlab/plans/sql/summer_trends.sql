-- Summer (June-August) mean of daily means and maximum seven-day average of
-- daily maxima per station-season (Fahrenheit), with the change from the
-- station's previous season.
WITH daily AS (
  SELECT year, station_id, date,
         CASE WHEN count(temp_f) = count(*) THEN max(temp_f) END AS daily_max,
         CASE WHEN count(temp_f) = count(*) THEN
              round_even(CAST(sum(CAST(temp_f AS DECIMAL(12,4))) * 10000 AS DOUBLE) / (100 * count(temp_f)), 0) / 100
         END AS mean_temp
  FROM readings GROUP BY year, station_id, date),
w AS (
  SELECT year, station_id, date,
         CASE WHEN count(daily_max) OVER win = 7
              THEN CAST(sum(CAST(daily_max AS DECIMAL(12,4))) OVER win AS DOUBLE) / 7 END AS avg7
  FROM daily
  WINDOW win AS (PARTITION BY year, station_id ORDER BY date
                 RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)),
m AS (
  SELECT year, station_id, count(*) AS n_summer_days,
         CAST(sum(CAST(mean_temp AS DECIMAL(12,4))) AS DOUBLE) / count(*) AS summer_mean
  FROM daily WHERE month(date) IN (6, 7, 8) AND mean_temp IS NOT NULL GROUP BY year, station_id),
x AS (
  SELECT year, station_id, max(avg7) AS mwmt FROM w WHERE month(date) IN (6, 7, 8) GROUP BY year, station_id),
s AS (
  SELECT DISTINCT year, station_id FROM readings),
j AS (
  SELECT s.station_id, s.year, coalesce(m.n_summer_days, 0) AS n_summer_days, m.summer_mean, x.mwmt
  FROM s LEFT JOIN m ON s.year = m.year AND s.station_id = m.station_id
         LEFT JOIN x ON s.year = x.year AND s.station_id = x.station_id)
SELECT station_id, year, n_summer_days, summer_mean, mwmt,
       lag(year) OVER p AS prev_year,
       summer_mean - lag(summer_mean) OVER p AS summer_mean_change,
       mwmt - lag(mwmt) OVER p AS mwmt_change
FROM j WINDOW p AS (PARTITION BY station_id ORDER BY year)
