-- The first page (rows 1 to 5) of the inventory sorted by name, then every other column.
SELECT row_number() OVER (ORDER BY station_name NULLS LAST, year NULLS LAST, station_id NULLS LAST,
                          latitude NULLS LAST, longitude NULLS LAST, county NULLS LAST,
                          logger_sn NULLS LAST, notes NULLS LAST) AS position, *
FROM deployments
ORDER BY position
LIMIT 5 OFFSET 0
