WITH records AS (FROM ${response_records}),
runs AS (FROM ${decided_runs}),
taken AS (
    SELECT run_id, record_no, reason
    FROM (SELECT run_id, unnest(response_ids) AS response_id FROM runs WHERE NOT failed)
    JOIN ${with_fields} USING (response_id)
)
SELECT run_id,
       if(failed, 'failed', 'stored') AS outcome,
       count(record_no) AS fetched_records,
       count(record_no) - count(reason) AS anonymized_records,
       anonymized_records AS stored_records,
       sum(anonymized_records) OVER (ORDER BY scheduled_at, run_id)::BIGINT AS table_rows
FROM runs LEFT JOIN taken USING (run_id)
GROUP BY run_id, scheduled_at, failed
