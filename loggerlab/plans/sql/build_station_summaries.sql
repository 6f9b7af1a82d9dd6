-- Deployment summary per station-season from the Fahrenheit daily rows.
WITH daily AS (
  SELECT year, station_id, date, count(*) AS n,
         CASE WHEN count(temp_f) = count(*) THEN min(temp_f) END AS min_temp,
         CASE WHEN count(temp_f) = count(*) THEN max(temp_f) END AS max_temp,
         CASE WHEN count(temp_f) = count(*) THEN
              round_even(CAST(sum(CAST(temp_f AS DECIMAL(12,4))) * 10000 AS DOUBLE) / (100 * count(temp_f)), 0) / 100
         END AS mean_temp,
         first(latitude ORDER BY date_time NULLS LAST, reading_id) AS latitude,
         first(longitude ORDER BY date_time NULLS LAST, reading_id) AS longitude
  FROM readings GROUP BY year, station_id, date)
SELECT year, station_id,
       coalesce(regexp_replace(CAST(CAST(first(latitude ORDER BY date NULLS LAST) AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', ''), 'NA')
       || ', ' ||
       coalesce(regexp_replace(CAST(CAST(first(longitude ORDER BY date NULLS LAST) AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', ''), 'NA') AS location,
       min(date) AS date_deployed, max(date) AS date_retrieved,
       count(*) AS n_days, CAST(sum(n) AS BIGINT) AS n_readings,
       CASE WHEN count(max_temp) = count(*) THEN round_even(CAST(CAST(max(max_temp) AS DECIMAL(12,4)) * 100 AS DOUBLE), 0) / 100 END AS max_temp,
       CASE WHEN count(min_temp) = count(*) THEN round_even(CAST(CAST(min(min_temp) AS DECIMAL(12,4)) * 100 AS DOUBLE), 0) / 100 END AS min_temp,
       CASE WHEN count(mean_temp) = count(*) THEN max(mean_temp) END AS max_daily_avg,
       CASE WHEN count(mean_temp) = count(*) THEN min(mean_temp) END AS min_daily_avg,
       CASE WHEN count(mean_temp) = count(*) THEN
            round_even(CAST(sum(CAST(mean_temp AS DECIMAL(12,4))) * 10000 AS DOUBLE) / (100 * count(mean_temp)), 0) / 100
       END AS avg_temp
FROM daily
GROUP BY year, station_id
