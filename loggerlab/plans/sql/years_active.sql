-- Each station's years, sorted with repeats, joined by ', '.
SELECT station_id,
       string_agg(coalesce(CAST(year AS VARCHAR), 'NA'), ', ' ORDER BY year NULLS LAST) AS years_active
FROM deployments
GROUP BY station_id
