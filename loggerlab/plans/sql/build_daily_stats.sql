-- Daily statistics in Fahrenheit: nulls spread to min, max and mean;
-- exact decimal mean rounded half to even; first position by time then id.
SELECT year, station_id, date, count(*) AS n,
       CASE WHEN count(temp_f) = count(*) THEN min(temp_f) END AS min_temp,
       CASE WHEN count(temp_f) = count(*) THEN max(temp_f) END AS max_temp,
       CASE WHEN count(temp_f) = count(*) THEN
            round_even(CAST(sum(CAST(temp_f AS DECIMAL(12,4))) * 10000 AS DOUBLE) / (100 * count(temp_f)), 0) / 100
       END AS mean_temp,
       first(latitude ORDER BY date_time NULLS LAST, reading_id) AS latitude,
       first(longitude ORDER BY date_time NULLS LAST, reading_id) AS longitude,
       CAST(date AS TIMESTAMP) + INTERVAL 12 HOUR AS date_time
FROM readings
GROUP BY year, station_id, date
