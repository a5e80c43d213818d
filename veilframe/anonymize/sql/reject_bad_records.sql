WITH records AS (FROM ${line_records})
SELECT line_id, reason FROM ${with_fields} WHERE reason IS NOT NULL
