WITH overall AS (
    SELECT CASE WHEN grouping(email) = 0 THEN 'email_provider_stats'
                WHEN grouping(country) = 0 THEN 'country_stats'
                ELSE 'age_group_stats'
           END AS view_name,
           country, email AS email_provider, birthday AS age_group, count(*) AS user_count,
           round(count(*) * 100 / (SELECT count(*) FROM stored_persons) * 100) / 100 AS percentage
    FROM stored_persons
    GROUP BY GROUPING SETS (email, country, birthday)
),
all_views AS (
    FROM overall
    UNION ALL
    SELECT 'email_by_country', country, email_provider, NULL, user_count, country_percentage
    FROM ${providers_by_country}
)
SELECT view_name,
       row_number() OVER (
           PARTITION BY view_name
           ORDER BY if(view_name = 'email_by_country', country, age_group) NULLS LAST,
                    user_count DESC, email_provider NULLS LAST, country NULLS LAST
       )::INT AS position,
       country, email_provider, age_group, user_count, percentage
FROM all_views
QUALIFY position <= 10
