-- Loggers, distinct stations and distinct years (null counts as a value).
SELECT count(*) AS n_loggers,
       count(DISTINCT station_id) + max(CASE WHEN station_id IS NULL THEN 1 ELSE 0 END) AS n_stations,
       count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS n_years
FROM deployments
