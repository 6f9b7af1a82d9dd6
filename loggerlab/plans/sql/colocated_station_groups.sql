-- Stations linked within 1 km, directly or through a chain (recursive closure).
WITH RECURSIVE pos AS (
  SELECT station_id, arg_min(latitude, (year, latitude, longitude)) AS lat,
         arg_min(longitude, (year, latitude, longitude)) AS lon
  FROM deployments
  WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  GROUP BY station_id),
links AS (
  SELECT a.station_id AS src, b.station_id AS dst
  FROM pos a JOIN pos b
    ON 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 1),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
grp AS (
  SELECT src AS station_id, min(dst) AS group_id FROM reach GROUP BY src)
SELECT station_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grp
