-- The newest reading of every logger (greatest time, then id) and the readings seen.
WITH g AS (
  SELECT station_id, logger_sn,
         arg_max({'reading_id': reading_id, 'date_time': date_time, 'temp_c': temp_c, 'temp_f': temp_f},
                 (date_time, reading_id)) FILTER (WHERE date_time IS NOT NULL) AS r,
         count(*) AS n_seen
  FROM readings
  GROUP BY station_id, logger_sn
  HAVING count(date_time) > 0)
SELECT station_id, logger_sn, r.reading_id AS reading_id, r.date_time AS date_time,
       r.temp_c AS temp_c, r.temp_f AS temp_f, n_seen
FROM g
