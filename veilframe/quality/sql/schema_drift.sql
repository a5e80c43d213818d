WITH objects AS (
    SELECT landed_at, unnest(['', 'address']) AS parent,
           unnest([record, json_extract(record, '$.address')]) AS object
    FROM ${line_records}
)
SELECT parent, member.key AS field_name,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string'
            ELSE lower(member.type)
       END AS json_type,
       count(*) AS line_count, min(landed_at) AS first_seen, max(landed_at) AS last_seen,
       if(parent = '',
          field_name IN ('id', 'firstname', 'lastname', 'email', 'phone', 'birthday', 'gender',
                         'address', 'website', 'image'),
          field_name IN ('id', 'street', 'streetName', 'buildingNumber', 'city', 'zipcode',
                         'country', 'country_code', 'latitude', 'longitude')) AS declared
FROM objects, LATERAL (SELECT key, type FROM json_each(object)) AS member
WHERE json_type(object) = 'OBJECT'
GROUP BY 1, 2, 3
