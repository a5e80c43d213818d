SELECT count(*) AS country_users,
       count(*) FILTER (email = 'mailbay.example') AS provider_users,
       round(provider_users * 100 / greatest(country_users, 1) * 100) / 100 AS percentage
FROM stored_persons
WHERE country = 'Germany'
