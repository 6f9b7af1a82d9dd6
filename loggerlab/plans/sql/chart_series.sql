-- Hourly readings and daily min, max and mean in Fahrenheit as one long series.
WITH daily AS (
  SELECT year, station_id, CAST(date AS TIMESTAMP) + INTERVAL 12 HOUR AS date_time,
         CASE WHEN count(temp_f) = count(*) THEN min(temp_f) END AS mn,
         CASE WHEN count(temp_f) = count(*) THEN max(temp_f) END AS mx,
         CASE WHEN count(temp_f) = count(*) THEN
              round_even(CAST(sum(CAST(temp_f AS DECIMAL(12,4))) * 10000 AS DOUBLE) / (100 * count(temp_f)), 0) / 100
         END AS me
  FROM readings GROUP BY year, station_id, date)
SELECT year, station_id, 'Hourly Temperature' AS series, date_time, temp_f AS value FROM readings
UNION ALL SELECT year, station_id, 'Daily Min', date_time, mn FROM daily
UNION ALL SELECT year, station_id, 'Daily Max', date_time, mx FROM daily
UNION ALL SELECT year, station_id, 'Mean Daily Temp.', date_time, me FROM daily
