WITH times AS (
    SELECT DISTINCT year, station_id, logger_sn, date_time FROM readings WHERE date_time IS NOT NULL
), following AS (
    SELECT *, lead(date_time) OVER (PARTITION BY year, station_id, logger_sn ORDER BY date_time) AS next,
           max(date_time) OVER (PARTITION BY year) AS clock
    FROM times
)
SELECT year, station_id, logger_sn, date_time AS silent_since, date_time + INTERVAL 24 HOUR AS alert_at, next AS resumed_at
FROM following
WHERE coalesce(next, clock) - date_time > INTERVAL 24 HOUR
