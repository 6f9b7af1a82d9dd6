-- Inventory rows whose station-season has readings.
SELECT * FROM deployments d
WHERE EXISTS (SELECT 1 FROM readings r WHERE r.year = d.year AND r.station_id = d.station_id)
