SELECT response_id, run_id,
       first(response_id) OVER copies AS original_response_id,
       len(elements) AS record_count,
       (epoch_us(fetched_at) - epoch_us(first(fetched_at) OVER copies)) // 1000000 AS gap_seconds
FROM ${judged_responses}
WHERE len(elements) > 0
WINDOW copies AS (PARTITION BY body ORDER BY fetched_at, response_id)
QUALIFY response_id <> original_response_id
