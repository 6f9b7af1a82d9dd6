-- Days over 72 °F per station-season and the longest run of consecutive such dates.
WITH d AS (
  SELECT year, station_id, date,
         CASE WHEN count(temp_f) = count(*) THEN max(temp_f) END AS max_temp
  FROM readings GROUP BY year, station_id, date),
hot AS (
  SELECT year, station_id, date,
         date - CAST(row_number() OVER (PARTITION BY year, station_id ORDER BY date) AS INTEGER) AS island
  FROM d WHERE max_temp > 72 AND date IS NOT NULL),
runs AS (
  SELECT year, station_id, max(n) AS longest_run
  FROM (SELECT year, station_id, island, count(*) AS n FROM hot GROUP BY year, station_id, island)
  GROUP BY year, station_id)
SELECT s.year, s.station_id, s.n_days, s.days_over, coalesce(r.longest_run, 0) AS longest_run, s.days_unknown
FROM (SELECT year, station_id, count(*) AS n_days,
             count(CASE WHEN max_temp > 72 THEN 1 END) AS days_over,
             count(CASE WHEN max_temp IS NULL THEN 1 END) AS days_unknown
      FROM d GROUP BY year, station_id) s
LEFT JOIN runs r ON s.year = r.year AND s.station_id = r.station_id
