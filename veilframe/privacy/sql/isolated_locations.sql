WITH places AS (
    SELECT record_id, country, radians(latitude) AS north, radians(longitude) AS east
    FROM ${raw_records}
    WHERE on_globe
)
SELECT a.record_id, a.country, (count(*) - 1)::INT AS neighbours
FROM places AS a JOIN places AS b ON b.north BETWEEN a.north - 0.002 AND a.north + 0.002
WHERE 2 * 6371 * asin(least(1, sqrt(sin((a.north - b.north) / 2) ^ 2
      + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2))) <= 10
GROUP BY ALL
HAVING neighbours < 4
