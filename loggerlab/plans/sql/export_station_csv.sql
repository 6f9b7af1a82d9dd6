-- Every reading with its position in its station-season file.
SELECT *, row_number() OVER (PARTITION BY year, station_id ORDER BY date_time NULLS LAST, reading_id) AS file_order
FROM readings
