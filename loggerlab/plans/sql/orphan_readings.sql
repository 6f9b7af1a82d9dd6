-- Station-seasons with readings but no inventory row of that season.
SELECT r.year, r.station_id, count(*) AS n_readings, min(r.date) AS first_date, max(r.date) AS last_date,
       r.station_id IN (SELECT station_id FROM deployments WHERE station_id IS NOT NULL) AS in_other_year
FROM readings r
WHERE NOT EXISTS (SELECT 1 FROM deployments d WHERE d.year = r.year AND d.station_id = r.station_id)
GROUP BY r.year, r.station_id
