SELECT *, sum(stored_rows) OVER ()::BIGINT AS table_rows
FROM (
    SELECT 1 AS append_no, 'stored_persons' AS load, count(*) AS stored_rows FROM stored_persons
    UNION ALL
    SELECT 2, 'incoming_persons', count(*) FROM incoming_persons
    UNION ALL
    SELECT 3, 'incoming_persons', 0
)
