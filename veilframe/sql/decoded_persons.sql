-- Each element of each good response as typed columns. Values of another JSON type are null.
WITH typed AS (
    SELECT response_id, record_no, record,
           [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN json_extract(record, [
               '$.firstname', '$.lastname', '$.email', '$.phone', '$.birthday', '$.gender',
               '$.address.street', '$.address.streetName', '$.address.buildingNumber',
               '$.address.city', '$.address.zipcode', '$.address.country', '$.address.country_code',
               '$.website', '$.image'])] AS s,
           [if(json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(v AS DOUBLE), NULL)
            FOR v IN json_extract(record, ['$.address.latitude', '$.address.longitude'])] AS n
    FROM ${response_records}
)
SELECT response_id, record_no,
       if(json_type(record, '$.id') LIKE '%BIGINT', try_cast(record ->> '$.id' AS BIGINT), NULL)
           AS id,
       s[1] AS firstname, s[2] AS lastname, s[3] AS email, s[4] AS phone, s[5] AS birthday,
       s[6] AS gender, s[7] AS street, s[8] AS streetname, s[9] AS buildingnumber, s[10] AS city,
       s[11] AS zipcode, s[12] AS country, s[13] AS country_code,
       n[1] AS latitude, n[2] AS longitude, s[14] AS website, s[15] AS image
FROM typed
