WITH once AS (
    SELECT DISTINCT * EXCLUDE (reading_id) FROM readings
    WHERE date_time IS NOT NULL AND temp_f IS NOT NULL
), points AS (
    SELECT year, station_id, logger_sn, coalesce(logger_sn, '-') AS k, date_time AS t, avg(temp_f) AS v
    FROM once GROUP BY ALL
), hours AS (
    SELECT year, station_id, logger_sn, k,
           unnest(generate_series(date_trunc('hour', min(t) + INTERVAL 3599999999 MICROSECOND), max(t), INTERVAL 1 HOUR)) AS hour
    FROM points GROUP BY year, station_id, logger_sn, k
), earlier AS (
    SELECT h.*, p.t AS t0, p.v AS v0
    FROM hours h ASOF JOIN points p
      ON h.year = p.year AND h.station_id = p.station_id AND h.k = p.k AND h.hour >= p.t
), both_sides AS (
    SELECT e.*, p.t AS t1, p.v AS v1
    FROM earlier e ASOF JOIN points p
      ON e.year = p.year AND e.station_id = p.station_id AND e.k = p.k AND e.hour <= p.t
)
SELECT year, station_id, logger_sn, hour,
       CASE WHEN t0 = hour THEN v0
            WHEN t1 - t0 <= INTERVAL 3 HOUR
            THEN v0 + (v1 - v0) * (epoch_us(hour) - epoch_us(t0)) / (epoch_us(t1) - epoch_us(t0)) END AS temp,
       CASE WHEN t0 = hour THEN 'measured' WHEN t1 - t0 <= INTERVAL 3 HOUR THEN 'interpolated' ELSE 'missing' END AS source
FROM both_sides
