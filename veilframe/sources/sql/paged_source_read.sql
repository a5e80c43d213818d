SELECT run_id, page_no,
       least(1000, total_persons - 1000 * (page_no - 1))::INT AS quantity,
       attempt AS attempts,
       CASE WHEN response_id IS NULL THEN 'missing'
            WHEN problem IS NULL THEN 'ok'
            WHEN problem IN ('timeout', 'http_error') THEN problem
            ELSE 'bad_body'
       END AS outcome,
       coalesce(len(elements), 0) AS record_count
FROM ${retried_pages}
