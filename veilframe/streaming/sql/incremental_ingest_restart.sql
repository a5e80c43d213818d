WITH records AS (
    SELECT {response_id: response_id, record_no: record_no} AS trace,
           response_id || '|' || record_no AS row_key, record
    FROM ${response_records}
)
FROM ${anonymized_records}
