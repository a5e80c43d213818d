-- The rows of `dated` with their birthday text parsed, and the age that it gives on 2025-06-01.
SELECT *,
       CASE WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{1,2}-([0-9]{1,2}| [0-9])')
                 AND NOT starts_with(birthday, '0000')
            THEN try(make_date(split_part(birthday, '-', 1)::INT,
                               split_part(birthday, '-', 2)::INT,
                               split_part(birthday, '-', 3)::INT))
       END AS born,
       (2025 - year(born) - (strftime(born, '%m-%d') > '06-01')::INT)::INT AS age,
       floor(age / 10)::INT * 10 AS decade,
       coalesce('[' || decade || '-' || (decade + 10) || ']', '[unknown]') AS age_group
FROM dated
