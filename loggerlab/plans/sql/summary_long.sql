-- The Fahrenheit summary as ten labelled text rows per station-season.
WITH daily AS (
  SELECT year, station_id, date, count(*) AS n,
         CASE WHEN count(temp_f) = count(*) THEN min(temp_f) END AS min_temp,
         CASE WHEN count(temp_f) = count(*) THEN max(temp_f) END AS max_temp,
         CASE WHEN count(temp_f) = count(*) THEN
              round_even(CAST(sum(CAST(temp_f AS DECIMAL(12,4))) * 10000 AS DOUBLE) / (100 * count(temp_f)), 0) / 100
         END AS mean_temp,
         first(latitude ORDER BY date_time NULLS LAST, reading_id) AS latitude,
         first(longitude ORDER BY date_time NULLS LAST, reading_id) AS longitude
  FROM readings GROUP BY year, station_id, date),
s AS (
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
  FROM daily GROUP BY year, station_id),
t AS (
  SELECT *,
    coalesce(regexp_replace(CAST(CAST(max_temp AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', ''), 'NA') || ' °F' AS t6,
    coalesce(regexp_replace(CAST(CAST(min_temp AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', ''), 'NA') || ' °F' AS t7,
    coalesce(regexp_replace(CAST(CAST(max_daily_avg AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', ''), 'NA') || ' °F' AS t8,
    coalesce(regexp_replace(CAST(CAST(min_daily_avg AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', ''), 'NA') || ' °F' AS t9,
    coalesce(regexp_replace(CAST(CAST(avg_temp AS DECIMAL(24,6)) AS VARCHAR), '\.?0+$', ''), 'NA') || ' °F' AS t10
  FROM s)
SELECT year, station_id, CAST(p.position AS INTEGER) AS position, p.name,
       CASE p.position WHEN 1 THEN location WHEN 2 THEN CAST(date_deployed AS VARCHAR)
            WHEN 3 THEN CAST(date_retrieved AS VARCHAR) WHEN 4 THEN CAST(n_days AS VARCHAR)
            WHEN 5 THEN CAST(n_readings AS VARCHAR) WHEN 6 THEN t6 WHEN 7 THEN t7
            WHEN 8 THEN t8 WHEN 9 THEN t9 WHEN 10 THEN t10 END AS value
FROM t CROSS JOIN (VALUES (1, 'Location'), (2, 'Date Deployed'), (3, 'Date Retrieved'),
                          (4, 'Number of Days'), (5, 'Number of Readings'), (6, 'Max Temperature'),
                          (7, 'Min Temperature'), (8, 'Max Daily Average'), (9, 'Min Daily Average'),
                          (10, 'Average Temperature')) AS p(position, name)
