-- Each planned page with the response of its highest attempt, and that response's problem.
SELECT run_id, page_no, total_persons, response_id, attempt, http_status, envelope, elements,
       if(response_id IS NULL, 'missing', problem) AS problem
FROM ${planned_pages}
LEFT JOIN (
    SELECT DISTINCT ON (run_id, page_no) * FROM ${judged_responses} ORDER BY attempt DESC, response_id DESC
) USING (run_id, page_no)
