WITH cells AS (
    SELECT country, email, count(*) AS n,
           sum(n) FILTER (n < 5) OVER (PARTITION BY country) AS pool,
           row_number() OVER (PARTITION BY country, n < 5 ORDER BY n, email NULLS LAST) AS place
    FROM stored_persons
    GROUP BY country, email
    QUALIFY sum(n) OVER (PARTITION BY country) >= 5
)
SELECT country,
       n < 5 OR coalesce(pool < 5 AND place = 1, false) AS pooled,
       if(pooled, NULL, email) AS email_provider,
       sum(n)::BIGINT AS user_count
FROM cells
GROUP BY ALL
