-- Stations of the second-latest season carried to the latest season.
WITH t AS (SELECT max(year) AS y FROM deployments),
f AS (SELECT max(year) AS y FROM deployments WHERE year < (SELECT y FROM t)),
src AS (SELECT DISTINCT station_id FROM deployments
        WHERE year = (SELECT y FROM f) AND station_id IS NOT NULL),
dst AS (SELECT DISTINCT station_id FROM deployments
        WHERE year = (SELECT y FROM t) AND station_id IS NOT NULL)
SELECT s.station_id,
       CASE WHEN d.station_id IS NOT NULL THEN s.station_id ELSE (SELECT min(station_id) FROM dst) END AS to_station_id,
       d.station_id IS NOT NULL AS kept
FROM src s LEFT JOIN dst d ON s.station_id = d.station_id
