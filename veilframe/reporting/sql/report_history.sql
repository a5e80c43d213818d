WITH persons AS (
    SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS day, country, uses_provider, age
    FROM ${raw_rows}
    WHERE has_address
),
to_date AS (
    FROM (SELECT DISTINCT day AS landed_day FROM persons) JOIN persons ON day <= landed_day
),
leaders AS (
    SELECT landed_day, country AS top_country
    FROM to_date
    WHERE uses_provider AND country IS NOT NULL
    GROUP BY landed_day, country
    QUALIFY row_number() OVER (PARTITION BY landed_day ORDER BY count(*) DESC, country) = 1
)
SELECT landed_day,
       count(*) AS table_rows,
       round(count(*) FILTER (country = 'Germany' AND uses_provider) * 100
             / greatest(count(*) FILTER (country = 'Germany'), 1) * 100) / 100
           AS germany_percentage,
       count(*) FILTER (uses_provider AND age BETWEEN 60 AND 109) AS senior_count,
       top_country
FROM to_date LEFT JOIN leaders USING (landed_day)
GROUP BY landed_day, top_country
