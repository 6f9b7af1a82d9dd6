-- Station-seasons listed more than once, exact repeats told from conflicting rows.
WITH r AS (
  SELECT year, station_id, station_name, latitude, longitude, county, logger_sn, notes, count(*) AS k
  FROM deployments
  GROUP BY year, station_id, station_name, latitude, longitude, county, logger_sn, notes)
SELECT year, station_id, CAST(sum(k) AS BIGINT) AS n_rows, count(*) AS n_distinct, count(*) = 1 AS exact_repeat
FROM r
GROUP BY year, station_id
HAVING sum(k) >= 2
