WITH profiles AS (
    UNPIVOT (
        SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, '****'))] AS "\0"
        FROM stored_persons
    ) ON COLUMNS(*) INTO NAME field_name VALUE counts
)
SELECT field_name, field_no AS position, counts[1] AS filled_rows, counts[2] AS clear_rows
FROM profiles JOIN field_catalog USING (field_name)
