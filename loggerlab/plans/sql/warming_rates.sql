WITH daily AS (
    SELECT station_id, year, month(date) * 100 + day(date) AS calendar_day, avg(temp_f) AS y
    FROM readings WHERE date IS NOT NULL AND temp_f IS NOT NULL GROUP BY station_id, year, date
), centred AS (
    SELECT station_id, year - avg(year) OVER w AS x, y - avg(y) OVER w AS y, min(year) OVER w < max(year) OVER w AS compared
    FROM daily WINDOW w AS (PARTITION BY station_id, calendar_day)
), spans AS (
    SELECT station_id, min(year) AS first_year, max(year) AS last_year FROM readings GROUP BY ROLLUP (station_id)
), rates AS (
    SELECT station_id, sum(x * y) / nullif(sum(x * x), 0) AS rate, count(*) AS n_days FROM centred WHERE compared GROUP BY ROLLUP (station_id)
)
SELECT s.station_id, rate, coalesce(n_days, 0) AS n_days, first_year, last_year
FROM spans s LEFT JOIN rates r ON s.station_id IS NOT DISTINCT FROM r.station_id
