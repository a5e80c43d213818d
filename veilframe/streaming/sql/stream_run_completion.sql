WITH answered AS (SELECT DISTINCT run_id, page_no FROM ${judged_responses} WHERE problem IS NULL)
SELECT run_id, scheduled_at, count(*)::INT AS pages
FROM ${planned_pages} LEFT JOIN answered USING (run_id, page_no)
GROUP BY run_id, scheduled_at
HAVING count(answered.page_no) = count(*)
