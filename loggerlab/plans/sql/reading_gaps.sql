-- Gaps longer than 1.5 recording intervals in each logger's record.
WITH t AS (
  SELECT DISTINCT year, station_id, logger_sn, date_time AS t FROM readings WHERE date_time IS NOT NULL),
p AS (
  SELECT year, station_id, logger_sn,
         lag(t) OVER (PARTITION BY year, station_id, logger_sn ORDER BY t) AS prev, t
  FROM t),
d AS (
  SELECT *, epoch_us(t) - epoch_us(prev) AS dus FROM p WHERE prev IS NOT NULL),
f AS (
  SELECT year, station_id, logger_sn, dus, count(*) AS k FROM d GROUP BY ALL),
iv AS (
  SELECT year, station_id, logger_sn, arg_max(dus, k * 1e15 - dus) AS iv FROM f GROUP BY ALL)
SELECT d.year, d.station_id, d.logger_sn, d.prev AS gap_start, d.t AS gap_end,
       d.dus / 3600000000.0 AS gap_hours, iv.iv / 60000000.0 AS interval_minutes,
       CAST(round(d.dus / iv.iv) AS BIGINT) - 1 AS missing
FROM d JOIN iv ON d.year = iv.year AND d.station_id = iv.station_id
              AND d.logger_sn IS NOT DISTINCT FROM iv.logger_sn
WHERE d.dus > 1.5 * iv.iv
