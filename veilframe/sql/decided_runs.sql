-- Each run with whether it failed, and the responses of its pages' highest attempts.
WITH last_attempts AS (
    SELECT DISTINCT ON (run_id, page_no) run_id, page_no, response_id, problem
    FROM ${judged_responses}
    ORDER BY attempt DESC, response_id DESC
)
SELECT run_id, fetch_runs.scheduled_at,
       bool_or(page_no IS NOT NULL AND (response_id IS NULL OR problem IS NOT NULL)) AS failed,
       list(response_id) AS response_ids
FROM fetch_runs
LEFT JOIN ${planned_pages} USING (run_id)
LEFT JOIN last_attempts USING (run_id, page_no)
GROUP BY ALL
