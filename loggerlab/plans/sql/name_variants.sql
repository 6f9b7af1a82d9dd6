-- Stations whose names differ across rows, before and after normalizing.
SELECT station_id,
       count(DISTINCT station_name) AS n_names,
       count(DISTINCT trim(regexp_replace(lower(nfc_normalize(station_name)), '\s+', ' ', 'g'))) AS n_normalized,
       count(*) - count(station_name) AS n_null_names
FROM deployments
WHERE station_id IS NOT NULL
GROUP BY station_id
HAVING count(DISTINCT station_name) > 1
    OR (count(*) - count(station_name) > 0 AND count(DISTINCT station_name) > 0)
