-- Each page that a run plans.
SELECT run_id, scheduled_at, total_persons,
       unnest(range(1, ceil(total_persons / 1000)::INT + 1))::INT AS page_no
FROM fetch_runs
