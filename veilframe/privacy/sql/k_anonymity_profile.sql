WITH sizes AS (
    SELECT CASE grouping(city, email, latitude)
               WHEN 7 THEN 'country' WHEN 3 THEN 'city' WHEN 1 THEN 'provider' ELSE 'location'
           END AS attribute_set,
           count(*) AS n
    FROM stored_persons
    GROUP BY country, gender, birthday, ROLLUP (city, email, (latitude, longitude))
)
SELECT attribute_set, count(n) AS group_count, min(n) AS smallest_group, max(n) AS largest_group,
       count(*) FILTER (n = 1) AS unique_rows,
       coalesce(sum(n) FILTER (n < 5), 0)::BIGINT AS rows_below_k
FROM unnest(['country', 'city', 'provider', 'location']) AS listed(attribute_set)
LEFT JOIN sizes USING (attribute_set)
GROUP BY attribute_set
