SELECT email AS email_provider, country,
       rank() OVER (PARTITION BY email ORDER BY count(*) DESC) AS rank,
       count(*) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY email) AS provider_share
FROM stored_persons
GROUP BY email, country
QUALIFY rank <= 3
