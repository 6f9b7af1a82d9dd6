-- Every date between each station-season's first and last reading date.
WITH counts AS (
  SELECT year, station_id, date, count(*) AS n_readings, count(temp_c) AS n_valid
  FROM readings GROUP BY year, station_id, date),
span AS (
  SELECT year, station_id, min(date) AS lo, max(date) AS hi
  FROM counts GROUP BY year, station_id HAVING min(date) IS NOT NULL),
days AS (
  SELECT year, station_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM span)
SELECT d.year, d.station_id, d.date,
       coalesce(c.n_readings, 0) AS n_readings, coalesce(c.n_valid, 0) AS n_valid,
       coalesce(c.n_readings, 0) > 0 AS has_data
FROM days d LEFT JOIN counts c
  ON d.year = c.year AND d.station_id = c.station_id AND d.date = c.date
