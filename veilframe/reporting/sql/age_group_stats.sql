SELECT birthday AS age_group, count(*) AS user_count,
       round(user_count * 100 / sum(user_count) OVER () * 100) / 100 AS percentage
FROM stored_persons
GROUP BY 1
