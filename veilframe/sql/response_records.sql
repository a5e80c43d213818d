-- Each element of each good response.
SELECT response_id,
       (generate_subscripts(elements, 1) - 1)::INT AS record_no,
       unnest(elements) AS record
FROM ${judged_responses}
