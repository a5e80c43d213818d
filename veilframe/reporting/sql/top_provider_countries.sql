SELECT rank() OVER (ORDER BY count(*) DESC) AS rank, country, count(*) AS user_count
FROM stored_persons
WHERE email = 'mailbay.example'
GROUP BY country
QUALIFY rank <= 3
