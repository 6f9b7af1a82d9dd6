-- Readings of the first week of July of the latest season.
SELECT * FROM readings
WHERE date_time >= make_timestamp((SELECT max(year) FROM readings), 7, 1, 0, 0, 0)
  AND date_time < make_timestamp((SELECT max(year) FROM readings), 7, 8, 0, 0, 0)
