-- Each record of raw_persons once.
SELECT DISTINCT ON (record_id) * FROM ${raw_rows}
