SELECT response_id, run_id, page_no, attempt, problem,
       CASE WHEN problem <> 'api_error' THEN NULL
            WHEN json_type(envelope, '$.message') = 'VARCHAR' THEN envelope ->> '$.message'
            ELSE 'Unknown API error'
       END AS message
FROM ${judged_responses}
WHERE problem IS NOT NULL
