WITH profiles AS (
    UNPIVOT (
        SELECT [count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, '****'))] AS "\0"
        FROM incoming_persons
    ) ON COLUMNS(*) INTO NAME field_name VALUE counts
)
SELECT field_name,
       if(is_masked, 'masked', 'unmasked') AS side,
       row_number() OVER (PARTITION BY is_masked ORDER BY field_no)::INT AS position,
       counts[1] AS filled_rows,
       counts[2] AS clear_rows
FROM profiles JOIN field_catalog USING (field_name)
