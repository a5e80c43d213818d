-- The accepted rows of `records`, de-identified. Their key is carried along in the struct `trace`.
WITH dated AS (
    SELECT trace, row_key, field,
           if(json_type(field['email']) = 'VARCHAR', field['email'] ->> '$', '') AS email,
           field['birthday'] ->> '$' AS birthday,
           try_cast(field['latitude'] AS DOUBLE) AS latitude,
           try_cast(field['longitude'] AS DOUBLE) AS longitude,
           map(policy_keys, [if(field[k] IS NULL, NULL, '****') FOR k IN policy_keys]) AS masked
    FROM ${with_fields}
    WHERE reason IS NULL
),
placed AS (FROM ${with_age})
SELECT trace.*,
       field['gender'] ->> '$' AS gender,
       field['country'] ->> '$' AS country,
       field['city'] ->> '$' AS city,
       field['country_code'] ->> '$' AS country_code,
       CASE WHEN len(string_split(email, '@')) = 2 THEN split_part(email, '@', 2)
            WHEN field['email'] IS NOT NULL THEN '****@****'
       END AS email,
       if(field['birthday'] IS NULL, NULL, age_group) AS birthday,
       blurred_latitude::FLOAT AS latitude,
       blurred_longitude::FLOAT AS longitude,
       masked['firstname'] AS firstname,
       masked['lastname'] AS lastname,
       masked['phone'] AS phone,
       masked['street'] AS street,
       masked['streetName'] AS streetname,
       masked['buildingNumber'] AS buildingnumber,
       masked['zipcode'] AS zipcode,
       masked['image'] AS image,
       masked['website'] AS website
FROM ${with_jitter}
