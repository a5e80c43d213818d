-- Each row of json_persons with its payload parsed.
WITH texts AS (SELECT line_id, landed_at, payload AS json_text FROM json_persons)
SELECT line_id, landed_at, parsed AS record FROM ${with_strict_json}
