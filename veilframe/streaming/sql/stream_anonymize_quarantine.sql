WITH records AS (FROM ${line_records}),
dated AS (SELECT *, field['birthday'] ->> '$' AS birthday FROM ${with_fields})
SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS landed_day,
       coalesce(reason, 'stored') AS outcome,
       if(reason IS NULL AND field['birthday'] IS NOT NULL, age_group, NULL) AS age_group,
       count(*) AS line_count
FROM ${with_age}
GROUP BY 1, 2, 3
