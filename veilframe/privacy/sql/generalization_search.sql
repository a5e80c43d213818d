WITH records AS (
    SELECT country, city, world_region, age, gender, email_provider, unnest(range(80))::INT AS n
    FROM ${raw_records} LEFT JOIN countries USING (country)
    WHERE has_address
),
sizes AS (
    SELECT n, count(*) AS size
    FROM records
    GROUP BY n,
             [[country, city], [country], [world_region], []][n // 20 + 1],
             floor(age / [1, 5, 10, 20, NULL][n // 4 % 5 + 1]),
             if(n // 2 % 2 = 0, gender, NULL),
             if(n % 2 = 0, email_provider, NULL)
),
safe AS (
    SELECT n // 20 AS place_level, n // 4 % 5 AS age_level, n // 2 % 2 AS gender_level,
           n % 2 AS provider_level,
           count(*) FILTER (size >= 5) AS group_count,
           coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS suppressed
    FROM (SELECT range::INT AS n FROM range(80)) LEFT JOIN sizes USING (n)
    GROUP BY n
    HAVING suppressed * 20 <= coalesce(sum(size), 0)
)
FROM safe AS a
WHERE 1 = (
    SELECT count(*) FROM safe AS b
    WHERE b.place_level <= a.place_level AND b.age_level <= a.age_level
      AND b.gender_level <= a.gender_level AND b.provider_level <= a.provider_level
)
