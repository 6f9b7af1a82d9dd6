WITH valid AS (
    SELECT *, CAST(temp_c AS DECIMAL(12,4)) AS d FROM readings WHERE date_time IS NOT NULL AND temp_c IS NOT NULL
), times AS (
    SELECT year, station_id, logger_sn, date_time, sum(d) AS total, count(*) AS n FROM valid GROUP BY ALL
), sides AS (
    SELECT *, lag(total) OVER w AS total0, lag(n) OVER w AS n0, lead(total) OVER w AS total1, lead(n) OVER w AS n1
    FROM times WINDOW w AS (PARTITION BY year, station_id, logger_sn ORDER BY date_time)
)
SELECT reading_id, year, station_id, v.logger_sn, date_time, temp_c,
       CAST(total0 AS DOUBLE) / n0 AS before, CAST(total1 AS DOUBLE) / n1 AS after
FROM valid v JOIN sides s USING (year, station_id, date_time)
WHERE v.logger_sn IS NOT DISTINCT FROM s.logger_sn
  AND ((d - 8) * n0 > total0 AND (d - 8) * n1 > total1 OR (d + 8) * n0 < total0 AND (d + 8) * n1 < total1)
