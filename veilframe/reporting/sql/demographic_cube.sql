SELECT grouping(country, city, gender, birthday)::INT AS rolled_up,
       country, city, gender, birthday AS age_group,
       count(*) AS user_count,
       count(*) FILTER (email = 'mailbay.example') AS provider_users,
       count(DISTINCT email) AS providers
FROM stored_persons
GROUP BY ROLLUP (country, city), CUBE (gender, birthday)
HAVING count(*) > 0
