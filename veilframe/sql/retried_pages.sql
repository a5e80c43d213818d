-- Each planned page with the first of its four attempts that isn't followed by a retry.
WITH requests AS (SELECT *, unnest([1, 2, 3, 4]) AS attempt FROM ${planned_pages})
SELECT DISTINCT ON (run_id, page_no) *
FROM requests LEFT JOIN ${judged_responses} USING (run_id, page_no, attempt)
WHERE attempt = 4 OR response_id IS NULL OR http_status NOT IN (429, 500, 502, 503, 504)
ORDER BY attempt, response_id DESC
