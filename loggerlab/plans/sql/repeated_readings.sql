-- Readings stored more than once (equal in every column but reading_id).
SELECT min(reading_id) AS first_id, max(reading_id) AS last_id, count(*) AS n_copies,
       year, station_id, date_time, date, temp_c, temp_f, latitude, longitude, logger_sn
FROM readings
GROUP BY year, station_id, date_time, date, temp_c, temp_f, latitude, longitude, logger_sn
HAVING count(*) >= 2
