-- Every download with its caption, prefix 'wav'.
WITH st AS (
  SELECT year, station_id, min(station_name) AS name FROM deployments GROUP BY year, station_id),
a AS (SELECT year, count(*) AS n FROM deployments GROUP BY year),
b AS (SELECT year, count(*) AS n FROM readings GROUP BY year),
yc AS (
  SELECT coalesce(a.year, b.year) AS year, coalesce(a.n, 0) AS s, coalesce(b.n, 0) AS o
  FROM a FULL OUTER JOIN b ON a.year IS NOT DISTINCT FROM b.year)
SELECT 'station' AS scope, year, station_id,
       'Data for selected site: ' || coalesce(CAST(year AS VARCHAR), 'NA') || ', Station #'
         || coalesce(CAST(station_id AS VARCHAR), 'NA') || ': ' || coalesce(name, 'NA') AS caption,
       coalesce(CAST(year AS VARCHAR), 'NA') || ' wav thermistor data for station '
         || coalesce(CAST(station_id AS VARCHAR), 'NA') || '.csv' AS file_name
FROM st
UNION ALL
SELECT 'year', year, CAST(NULL AS BIGINT),
       'Data for all sites in ' || coalesce(CAST(year AS VARCHAR), 'NA') || ': ' || CAST(s AS VARCHAR)
         || ' stations, ' || format('{:,}', o) || ' observations',
       coalesce(CAST(year AS VARCHAR), 'NA') || ' wav thermistor data.zip'
FROM yc
UNION ALL
SELECT 'inventory', CAST(NULL AS INTEGER), CAST(NULL AS BIGINT),
       'Logger list: ' || CAST(count(*) AS VARCHAR) || ' loggers deployed at '
         || CAST(count(DISTINCT station_id) + max(CASE WHEN station_id IS NULL THEN 1 ELSE 0 END) AS VARCHAR)
         || ' stations over '
         || CAST(count(DISTINCT year) + max(CASE WHEN year IS NULL THEN 1 ELSE 0 END) AS VARCHAR) || ' years',
       'wav thermistor list.csv'
FROM deployments
