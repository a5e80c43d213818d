WITH cells AS (
    SELECT country, city, gender, birthday AS age_group, count(*) AS n,
           n / sum(n) OVER (PARTITION BY country, city, gender, birthday) AS in_group,
           sum(n) OVER (PARTITION BY email) / sum(n) OVER () AS in_table
    FROM stored_persons
    GROUP BY country, city, gender, birthday, email
)
-- The providers that a group lacks differ by their whole share of the table.
SELECT country, city, gender, age_group, sum(n)::BIGINT AS user_count, count(*) AS providers,
       max(in_group) AS top_share,
       (sum(abs(in_group - in_table)) + 1 - sum(in_table)) / 2 AS distance
FROM cells
GROUP BY ALL
HAVING sum(n) >= 5
