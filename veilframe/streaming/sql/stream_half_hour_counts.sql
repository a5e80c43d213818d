SELECT to_timestamp(floor(epoch(fetched_at) / 1800) * 1800) AS window_start, country,
       count(*) AS user_count,
       count(*) FILTER (uses_provider) AS provider_users,
       count(*) FILTER (uses_provider AND age BETWEEN 60 AND 109) AS senior_count
FROM ${raw_rows}
WHERE has_address AND fetched_at IS NOT NULL
GROUP BY 1, 2
