WITH RECURSIVE members(record_id, country, path, axes) AS (
    SELECT record_id, country, '', [age, latitude, longitude]
    FROM ${raw_records}
    WHERE on_globe AND age IS NOT NULL
    UNION ALL
    SELECT record_id, country, path || arg_min(side, (axis - length(path) % 3 + 3) % 3), axes
    FROM (
        SELECT *, count(*) FILTER (side = '0') OVER cut AS lower, count(*) OVER cut AS n
        FROM (
            SELECT *, if(value <= quantile_disc(value, 0.5) OVER (PARTITION BY country, path, axis),
                         '0', '1') AS side
            FROM (SELECT *, unnest([0, 1, 2]) AS axis, unnest(axes) AS value FROM members)
        )
        WINDOW cut AS (PARTITION BY country, path, axis)
    )
    WHERE lower >= 10 AND n - lower >= 10
    GROUP BY record_id, country, path, axes
)
SELECT country, path, count(*) AS record_count,
       min(axes[1])::INT AS min_age, max(axes[1])::INT AS max_age,
       min(axes[2]) AS min_latitude, max(axes[2]) AS max_latitude,
       min(axes[3]) AS min_longitude, max(axes[3]) AS max_longitude
FROM (SELECT DISTINCT ON (record_id) * FROM members ORDER BY length(path) DESC)
GROUP BY country, path
HAVING count(*) >= 10
