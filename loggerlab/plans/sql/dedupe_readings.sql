-- Readings with each repeated reading kept once, as its smallest id.
SELECT min(reading_id) AS reading_id, year, station_id, date_time, date, temp_c, temp_f,
       latitude, longitude, logger_sn
FROM readings
GROUP BY year, station_id, date_time, date, temp_c, temp_f, latitude, longitude, logger_sn
