-- Picker labels cut to 80 characters with a closing ellipsis.
WITH l AS (
  SELECT year, station_id,
         'Station ' || coalesce(CAST(station_id AS VARCHAR), 'NA') || ': ' || coalesce(station_name, 'NA') AS label
  FROM deployments)
SELECT year, station_id, label,
       CASE WHEN length(label) > 80 THEN substring(label, 1, 77) || '...' ELSE label END AS title
FROM l
