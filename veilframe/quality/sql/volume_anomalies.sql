WITH records AS (FROM ${raw_records} WHERE fetch_day IS NOT NULL AND country IS NOT NULL),
grid AS (
    SELECT country, unnest((SELECT list(DISTINCT fetch_day) FROM records)) AS fetch_day
    FROM (SELECT DISTINCT country FROM records)
),
daily AS (
    SELECT country, fetch_day, count(record_id) AS record_count
    FROM grid LEFT JOIN records USING (country, fetch_day)
    GROUP BY ALL
),
centred AS (SELECT *, median(record_count) OVER (PARTITION BY country) AS usual_count FROM daily)
SELECT *,
       median(abs(record_count - usual_count)) OVER (PARTITION BY country) AS spread,
       (record_count - usual_count) / greatest(spread, 1) AS score
FROM centred
QUALIFY abs(score) > 5
