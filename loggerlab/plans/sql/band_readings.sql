-- Brook trout band of every reading in Fahrenheit.
SELECT reading_id, year, station_id, date_time, temp_f AS temp,
       CASE WHEN temp_f >= 32 AND temp_f < 52 THEN 'too_cold'
            WHEN temp_f >= 52 AND temp_f < 61 THEN 'optimal'
            WHEN temp_f >= 61 AND temp_f < 72 THEN 'acceptable'
            WHEN temp_f >= 72 AND temp_f < 100 THEN 'too_hot' END AS band
FROM readings
