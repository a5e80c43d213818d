WITH loaded AS (
    SELECT *, CASE WHEN landed_at < TIMESTAMPTZ '2025-05-10 00:00:00+00' THEN 1
                   WHEN landed_at < TIMESTAMPTZ '2025-05-20 00:00:00+00' THEN 2
                   ELSE 3
              END AS load_no
    FROM ${raw_records}
    WHERE has_address
)
SELECT fetch_day, country, email_provider, count(*) AS user_count,
       min(load_no) AS first_load, max(load_no) AS last_load
FROM loaded
GROUP BY ALL
