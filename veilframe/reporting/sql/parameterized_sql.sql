SELECT city, email AS email_provider, count(*) AS user_count,
       round(sum(count(*)) OVER (PARTITION BY email) * 100 / sum(count(*)) OVER () * 100) / 100
           AS country_percentage
FROM stored_persons
WHERE country = 'Germany'
GROUP BY city, email
QUALIFY count(*) >= 2
