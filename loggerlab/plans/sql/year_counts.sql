-- Inventory rows and readings per year.
WITH a AS (SELECT year, count(*) AS n FROM deployments GROUP BY year),
b AS (SELECT year, count(*) AS n FROM readings GROUP BY year)
SELECT coalesce(a.year, b.year) AS year, coalesce(a.n, 0) AS n_stations, coalesce(b.n, 0) AS n_observations
FROM a FULL OUTER JOIN b ON a.year IS NOT DISTINCT FROM b.year
