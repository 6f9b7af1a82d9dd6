WITH days AS (
    SELECT year, station_id, date, dayofyear(make_date(2020, month(date), day(date))) AS place,
           round_even(CAST(sum(CAST(temp_f AS DECIMAL(12,4))) * 10000 AS DOUBLE) / (100 * count(temp_f)), 0) / 100 AS mean
    FROM readings WHERE date IS NOT NULL AND temp_f IS NOT NULL GROUP BY year, station_id, date
), usual AS (
    SELECT a.year, a.station_id, a.date, a.mean, quantile_disc(b.mean, 0.9) AS threshold
    FROM days a JOIN days b ON a.station_id = b.station_id AND a.year <> b.year
     AND least(abs(a.place - b.place), 366 - abs(a.place - b.place)) <= 5
    GROUP BY ALL
), runs AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY year, station_id ORDER BY date) AS INTEGER) AS run
    FROM usual WHERE mean > threshold
)
SELECT year, station_id, min(date) AS start_date, max(date) AS end_date, count(*) AS n_days, max(mean - threshold) AS max_excess
FROM runs GROUP BY year, station_id, run HAVING count(*) >= 5
