WITH placed AS (FROM ${raw_records} WHERE on_globe),
moves AS (
    SELECT *, 10 * sqrt(lat_steps ^ 2 + (lon_steps * cos(radians(latitude))) ^ 2) AS km
    FROM ${with_steps}
)
SELECT country, count(*) AS record_count,
       count(*) FILTER (lat_steps = 0 AND lon_steps = 0) AS unmoved,
       count(*) FILTER (km > 10.001) AS beyond_radius,
       avg(km) AS mean_km, max(km) AS max_km
FROM moves
GROUP BY country
