-- Monthly statistics in Fahrenheit over the non-null temperatures.
SELECT year, station_id, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n, count(*) - count(temp_f) AS n_null, count(DISTINCT date) AS n_days,
       min(temp_f) AS min_temp, max(temp_f) AS max_temp,
       round_even(CAST(sum(CAST(temp_f AS DECIMAL(12,4))) * 10000 AS DOUBLE) / (100 * count(temp_f)), 0) / 100 AS mean_temp
FROM readings
GROUP BY year, station_id, month(date)
