-- The readings of the busiest station of the latest season, in time order.
WITH y AS (SELECT max(year) AS y FROM readings),
s AS (
  SELECT station_id FROM readings WHERE year = (SELECT y FROM y)
  GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1)
SELECT *, row_number() OVER (ORDER BY date_time NULLS LAST, reading_id) AS seq
FROM readings
WHERE year = (SELECT y FROM y) AND station_id = (SELECT station_id FROM s)
