-- Per county and date: station-seasons reporting and their daily means (Fahrenheit).
WITH daily AS (
  SELECT year, station_id, date,
         CASE WHEN count(temp_f) = count(*) THEN max(temp_f) END AS max_temp,
         CASE WHEN count(temp_f) = count(*) THEN
              round_even(CAST(sum(CAST(temp_f AS DECIMAL(12,4))) * 10000 AS DOUBLE) / (100 * count(temp_f)), 0) / 100
         END AS mean_temp
  FROM readings GROUP BY year, station_id, date),
county AS (SELECT year, station_id, min(county) AS county FROM deployments GROUP BY year, station_id)
SELECT c.county, d.date, count(*) AS n_stations, count(d.mean_temp) AS n_valid,
       CAST(sum(CAST(d.mean_temp AS DECIMAL(12,4))) AS DOUBLE) / count(d.mean_temp) AS avg_mean,
       max(d.max_temp) AS max_max
FROM daily d LEFT JOIN county c ON d.year = c.year AND d.station_id = c.station_id
GROUP BY c.county, d.date
