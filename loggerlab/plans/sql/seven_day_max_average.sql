-- Seven-day average of the daily maximum (Fahrenheit).
WITH daily AS (
  SELECT year, station_id, date,
         CASE WHEN count(temp_f) = count(*) THEN max(temp_f) END AS daily_max
  FROM readings GROUP BY year, station_id, date)
SELECT year, station_id, date, daily_max,
       CAST(count(*) OVER w AS INTEGER) AS n_days7,
       CASE WHEN count(daily_max) OVER w = 7
            THEN CAST(sum(CAST(daily_max AS DECIMAL(12,4))) OVER w AS DOUBLE) / 7 END AS avg7
FROM daily
WINDOW w AS (PARTITION BY year, station_id ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
