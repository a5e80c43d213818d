WITH RECURSIVE places AS (SELECT record_id, latitude, longitude FROM ${raw_records} WHERE on_globe),
tries(record_id, latitude, longitude, level, x, y, waiting) AS (
    SELECT *, 15, 0, 0, 0::BIGINT FROM places
    UNION ALL
    SELECT record_id, latitude, longitude, level - 1 AS next_level,
           least(floor((longitude + 180) / 360 * 2 ^ next_level), 2 ^ next_level - 1) AS next_x,
           least(floor((latitude + 90) / 180 * 2 ^ next_level), 2 ^ next_level - 1) AS next_y,
           count(*) OVER (PARTITION BY next_x, next_y)
    FROM tries
    WHERE waiting < 10 AND level > 0
)
SELECT record_id, level AS cell_level, x AS cell_x, y AS cell_y, waiting AS cell_records
FROM places LEFT JOIN (FROM tries WHERE waiting >= 10) USING (record_id)
