WITH records AS (
    SELECT {line_id: line_id} AS trace, line_id AS row_key, record FROM ${line_records}
)
FROM ${anonymized_records}
