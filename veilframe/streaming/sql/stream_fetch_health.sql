WITH windowed AS (
    SELECT to_timestamp((floor(epoch(fetched_at) / 1800) - unnest([0, 1, 2, 3])) * 1800)
               AS window_start,
           attempt, http_status, elapsed_ms
    FROM api_responses
)
SELECT window_start,
       count(*) AS requests,
       count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status >= 400) AS http_errors,
       (timeouts + http_errors) / requests AS error_rate,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM windowed
GROUP BY window_start
