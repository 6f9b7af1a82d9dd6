-- First time each station-season went over 77 °F, the largest reading then, and readings over.
WITH o AS (SELECT * FROM readings WHERE temp_f > 77)
SELECT year, station_id, min(date_time) AS first_time,
       first(temp_f ORDER BY date_time NULLS LAST, temp_f DESC) AS first_temp,
       count(*) AS n_over
FROM o
GROUP BY year, station_id
