WITH records AS (FROM ${line_records}),
dated AS (
    SELECT field, field['birthday'] ->> '$' AS birthday FROM ${with_fields} WHERE reason IS NULL
),
found AS (
    SELECT born, unnest(map_keys(field)) AS field_name, unnest(map_values(field)) AS value
    FROM ${with_age}
),
issues(field_name, issue) AS (
    SELECT field_name, 'missing'
    FROM unnest(['gender', 'country', 'city', 'country_code', 'email', 'birthday', 'latitude',
                 'longitude', 'firstname', 'lastname', 'phone', 'street', 'streetName',
                 'buildingNumber', 'zipcode', 'image', 'website']) AS fields(field_name)
    UNION ALL
    VALUES ('email', 'malformed'), ('birthday', 'unparseable'), ('latitude', 'null_value'),
           ('longitude', 'null_value')
)
SELECT field_name, issue,
       count(found.field_name) FILTER (
           CASE issue
               WHEN 'missing' THEN value IS NULL
               WHEN 'malformed'
                   THEN json_type(value) <> 'VARCHAR' OR len(string_split(value ->> '$', '@')) <> 2
               WHEN 'unparseable' THEN value IS NOT NULL AND born IS NULL
               ELSE json_type(value) = 'NULL'
           END
       ) AS line_count
FROM issues LEFT JOIN found USING (field_name)
GROUP BY field_name, issue
