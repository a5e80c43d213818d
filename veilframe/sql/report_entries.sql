-- The entries of the six-part report over `persons`.
WITH provider_users AS (FROM persons WHERE email = 'mailbay.example'),
listed AS (
    SELECT 'email_provider_stats' AS section, email AS label, count(*) AS n, n AS size, 5 AS length
    FROM persons GROUP BY email
    UNION ALL
    SELECT 'country_stats', country, count(*), count(*), 5 FROM persons GROUP BY country
    UNION ALL
    SELECT 'age_group_stats', birthday, count(*), 0, 10 FROM persons GROUP BY birthday
)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY size DESC, label NULLS LAST)::INT
           AS position,
       NULL::BIGINT AS rank,
       label,
       n AS user_count,
       round(n * 100 / (SELECT count(*) FROM persons) * 100) / 100 AS percentage
FROM listed
QUALIFY position <= length
UNION ALL
SELECT 'top_gmail_countries', row_number() OVER (ORDER BY count(*) DESC, country NULLS LAST)::INT,
       rank() OVER (ORDER BY count(*) DESC) AS place, country, count(*), NULL
FROM provider_users GROUP BY country
QUALIFY place <= 3
UNION ALL
SELECT 'germany_gmail_percentage', 1, NULL, NULL, NULL,
       round(count(*) FILTER (email = 'mailbay.example') * 100 / greatest(count(*), 1) * 100) / 100
FROM persons WHERE country = 'Germany'
UNION ALL
SELECT 'seniors_with_gmail', 1, NULL, NULL, count(*), NULL
FROM provider_users WHERE birthday IN ('[60-70]', '[70-80]', '[80-90]', '[90-100]', '[100-110]')
