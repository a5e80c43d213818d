SELECT DISTINCT ON (run_id) run_id, page_no, attempt, http_status, problem,
       CASE WHEN problem <> 'api_error' THEN NULL
            WHEN json_type(envelope, '$.message') = 'VARCHAR' THEN envelope ->> '$.message'
            ELSE 'Unknown API error'
       END AS message
FROM ${decided_pages}
WHERE problem IS NOT NULL
ORDER BY page_no
