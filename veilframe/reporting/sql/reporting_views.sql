WITH persons AS (
    SELECT country, email, birthday, true AS was_there FROM stored_persons
    UNION ALL
    SELECT country, email, birthday, false FROM incoming_persons
),
grouped AS (
    SELECT 'email_provider_stats' AS view_name, [email] AS label, was_there FROM persons
    UNION ALL SELECT 'country_stats', [country], was_there FROM persons
    UNION ALL SELECT 'email_by_country', [country, email], was_there FROM persons
    UNION ALL SELECT 'age_group_stats', [birthday], was_there FROM persons
)
SELECT view_name,
       count(DISTINCT label) FILTER (was_there) AS rows_before,
       count(label) FILTER (was_there) AS users_before,
       count(DISTINCT label) AS rows_after,
       count(label) AS users_after
FROM unnest(['email_provider_stats', 'country_stats', 'email_by_country', 'age_group_stats'])
    AS listed(view_name)
LEFT JOIN grouped USING (view_name)
GROUP BY view_name
