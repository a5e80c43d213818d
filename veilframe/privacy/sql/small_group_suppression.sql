WITH tried_0 AS (
    SELECT *, count(*) OVER (PARTITION BY country, city, gender, birthday) < 5 AS left_0
    FROM stored_persons
),
tried_1 AS (
    SELECT *,
           left_0 AND count_if(left_0) OVER (PARTITION BY country, gender, birthday) < 5 AS left_1
    FROM tried_0
),
tried_2 AS (
    SELECT *, left_1 AND count_if(left_1) OVER (PARTITION BY country, birthday) < 5 AS left_2
    FROM tried_1
),
tried_3 AS (
    SELECT *, left_2 AND count_if(left_2) OVER (PARTITION BY country) < 5 AS left_3 FROM tried_2
)
SELECT left_0::INT + left_1::INT + left_2::INT + left_3::INT AS release_level,
       if(left_3, '****', country) AS country,
       if(left_0, '****', city) AS city,
       if(left_1, '****', gender) AS gender,
       if(left_2, '****', birthday) AS age_group,
       count(*) AS user_count
FROM tried_3
GROUP BY 1, 2, 3, 4, 5
