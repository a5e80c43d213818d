-- Every row of api_responses with its problem, or with the elements of its data.
WITH texts AS (SELECT *, body AS json_text FROM api_responses)
SELECT *,
       parsed AS envelope,
       CASE WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status >= 400 THEN 'http_error'
            WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (envelope ->> '$.status') IS DISTINCT FROM 'OK' THEN 'api_error'
            WHEN json_type(envelope, '$.data') NOT IN ('ARRAY', 'NULL') THEN 'bad_data'
       END AS problem,
       CASE WHEN problem IS NULL THEN json_extract(envelope, '$.data[*]') ELSE [] END AS elements
FROM ${with_strict_json}
