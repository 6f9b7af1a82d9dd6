-- Readings older by more than 24 hours than what their logger had delivered before.
WITH h AS (
  SELECT reading_id, station_id, logger_sn, date_time,
         max(date_time) OVER (PARTITION BY station_id, logger_sn ORDER BY reading_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
  FROM readings)
SELECT *, (epoch_us(high_water) - epoch_us(date_time)) / 3600000000.0 AS lag_hours
FROM h
WHERE date_time IS NOT NULL AND (epoch_us(high_water) - epoch_us(date_time)) / 3600000000.0 > 24
