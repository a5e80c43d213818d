WITH counted AS (
    SELECT country, attribute, label, count(*) AS n
    FROM (UNPIVOT stored_persons ON email, city, birthday INTO NAME attribute VALUE label)
    GROUP BY ALL
),
commonest AS (
    SELECT country,
           list(label ORDER BY n DESC, label) FILTER (attribute = 'email') AS providers,
           list(label ORDER BY n DESC, label) FILTER (attribute = 'city') AS cities,
           list(label ORDER BY n DESC, label) FILTER (attribute = 'birthday') AS age_groups
    FROM counted
    GROUP BY country
),
headlines AS (
    SELECT country,
           count(*) AS user_count,
           count(*) FILTER (email = 'mailbay.example') AS provider_users,
           round(provider_users * 100 / user_count * 100) / 100 AS provider_percentage,
           count(*) FILTER (email = 'mailbay.example' AND birthday IN
                            ('[60-70]', '[70-80]', '[80-90]', '[90-100]', '[100-110]'))
               AS senior_count
    FROM stored_persons
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT headlines.*, coalesce(providers[:5], []) AS top_providers, cities[1] AS top_city,
       age_groups[1] AS top_age_group
FROM headlines LEFT JOIN commonest USING (country)
