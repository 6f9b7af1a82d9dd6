-- Map extent; a null anywhere makes that column's bounds null.
SELECT CASE WHEN count(latitude) = count(*) THEN min(latitude) END AS min_lat,
       CASE WHEN count(latitude) = count(*) THEN max(latitude) END AS max_lat,
       CASE WHEN count(longitude) = count(*) THEN min(longitude) END AS min_lng,
       CASE WHEN count(longitude) = count(*) THEN max(longitude) END AS max_lng
FROM deployments
