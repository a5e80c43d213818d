SELECT country, city, count(*) AS user_count,
       CASE WHEN country IS NOT NULL
            THEN round(user_count * 100 / sum(user_count) OVER (PARTITION BY country) * 100) / 100
       END AS country_percentage
FROM stored_persons
GROUP BY 1, 2
