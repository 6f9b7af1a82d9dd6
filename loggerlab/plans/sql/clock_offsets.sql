WITH angles AS (
    SELECT *, coalesce(logger_sn, '-') AS k, 2 * pi() * epoch_us(date_time - date_trunc('day', date_time)) / 86400000000 AS w
    FROM readings
), centred AS (
    SELECT year, station_id, k, cos(w) - avg(cos(w)) OVER d AS c, sin(w) - avg(sin(w)) OVER d AS s, temp_c - avg(temp_c) OVER d AS y
    FROM angles WHERE date_time IS NOT NULL AND temp_c IS NOT NULL
    WINDOW d AS (PARTITION BY year, station_id, k, CAST(date_time AS DATE))
), sums AS (
    SELECT year, station_id, k, sum(c * c) AS cc, sum(s * s) AS ss, sum(c * s) AS cs, sum(c * y) AS cy, sum(s * y) AS sy
    FROM centred GROUP BY ALL
), waves AS (
    SELECT year, station_id, k, (cy * ss - sy * cs) / (cc * ss - cs * cs) AS a, (sy * cc - cy * cs) / (cc * ss - cs * cs) AS b
    FROM sums WHERE cc * ss - cs * cs > 1e-9 * (cc + ss) ^ 2
), peaks AS (
    SELECT year, station_id, k, ((atan2(b, a) * 12 / pi()) % 24 + 24) % 24 AS peak_hour FROM waves WHERE sqrt(a * a + b * b) >= 0.01
), places AS (
    SELECT year, station_id, k, radians(first(latitude ORDER BY date_time NULLS LAST, reading_id)) AS lat,
           radians(first(longitude ORDER BY date_time NULLS LAST, reading_id)) AS lon
    FROM angles WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
), loggers AS (
    SELECT l.*, lat, lon, peak_hour
    FROM (SELECT DISTINCT year, station_id, logger_sn, k FROM angles) l
    LEFT JOIN places USING (year, station_id, k) LEFT JOIN peaks USING (year, station_id, k)
), near AS (
    SELECT a.year, a.station_id, a.k, a.peak_hour - b.peak_hour AS d
    FROM loggers a JOIN loggers b ON a.year = b.year AND a.station_id <> b.station_id AND b.peak_hour IS NOT NULL
    WHERE 2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))) <= 100
), offsets AS (
    SELECT year, station_id, k, count(*) AS n, median(d - 24 * ceil((d - 12) / 24)) AS offset_hours FROM near GROUP BY ALL
)
SELECT year, station_id, logger_sn, peak_hour, coalesce(n, 0) AS n_neighbours, offset_hours
FROM loggers LEFT JOIN offsets USING (year, station_id, k)
