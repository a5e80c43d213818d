WITH records AS (FROM ${line_records})
SELECT line_id,
       field['gender'] ->> '$' AS gender,
       field['country'] ->> '$' AS country,
       field['city'] ->> '$' AS city,
       field['country_code'] ->> '$' AS country_code,
       if(json_type(field['email']) = 'VARCHAR', field['email'] ->> '$', NULL) AS email,
       if(json_type(field['birthday']) = 'VARCHAR', field['birthday'] ->> '$', NULL) AS birthday,
       try_cast(field['latitude'] AS DOUBLE) AS latitude,
       try_cast(field['longitude'] AS DOUBLE) AS longitude,
       field['firstname'] ->> '$' AS firstname,
       field['lastname'] ->> '$' AS lastname,
       field['phone'] ->> '$' AS phone,
       field['street'] ->> '$' AS street,
       field['streetName'] ->> '$' AS streetname,
       field['buildingNumber'] ->> '$' AS buildingnumber,
       field['zipcode'] ->> '$' AS zipcode,
       field['image'] ->> '$' AS image,
       field['website'] ->> '$' AS website
FROM ${with_fields}
WHERE reason IS NULL
