WITH later AS (
    SELECT age_group, born, unnest([DATE '2026-02-28', DATE '2030-06-01']) AS as_of
    FROM ${raw_records}
),
aged AS (
    SELECT *,
           year(as_of) - year(born) - (strftime(born, '%m-%d') > strftime(as_of, '%m-%d'))::INT
               AS age,
           floor(age / 10)::INT * 10 AS low
    FROM later
)
SELECT as_of, age_group AS from_group,
       coalesce('[' || low || '-' || (low + 10) || ']', '[unknown]') AS to_group,
       count(*) AS user_count,
       count(*) / sum(count(*)) OVER (PARTITION BY as_of, age_group) AS share
FROM aged
GROUP BY 1, 2, 3
