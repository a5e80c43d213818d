WITH records AS (
    SELECT {response_id: response_id} AS trace, response_id || '|' || record_no AS row_key, record
    FROM ${response_records}
    WHERE response_id IN (SELECT unnest(response_ids) FROM ${decided_runs} WHERE NOT failed)
),
persons AS (FROM stored_persons UNION ALL BY NAME FROM ${anonymized_records})
FROM ${report_entries}
