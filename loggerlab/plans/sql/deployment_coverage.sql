-- Coverage of each logger deployment.
WITH t AS (
  SELECT DISTINCT year, station_id, logger_sn, date_time AS t FROM readings WHERE date_time IS NOT NULL),
g AS (
  SELECT year, station_id, logger_sn, count(*) AS n_times,
         max(dus) AS max_gap
  FROM (SELECT *, epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY year, station_id, logger_sn ORDER BY t)) AS dus
        FROM t)
  GROUP BY ALL)
SELECT r.year, r.station_id, r.logger_sn, min(r.date_time) AS first_time, max(r.date_time) AS last_time,
       count(*) AS n_readings, coalesce(any_value(g.n_times), 0) AS n_times,
       count(*) - count(r.date_time) AS n_no_time, count(*) - count(r.temp_c) AS n_null_temp,
       CASE WHEN coalesce(any_value(g.n_times), 0) = 0 THEN NULL
            WHEN any_value(g.n_times) = 1 THEN 0.0
            ELSE any_value(g.max_gap) / 3600000000.0 END AS max_gap_hours
FROM readings r LEFT JOIN g ON r.year = g.year AND r.station_id = g.station_id
                           AND r.logger_sn IS NOT DISTINCT FROM g.logger_sn
GROUP BY r.year, r.station_id, r.logger_sn
