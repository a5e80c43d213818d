WITH placed AS (SELECT *, record_id AS row_key FROM ${raw_rows} WHERE has_address)
SELECT record_id, gender, country, city, address.country_code,
       email_provider AS email, age_group AS birthday,
       blurred_latitude::FLOAT AS latitude, blurred_longitude::FLOAT AS longitude,
       '****' AS firstname, '****' AS lastname, '****' AS phone, '****' AS street,
       '****' AS streetname, '****' AS buildingnumber, '****' AS zipcode, '****' AS image,
       '****' AS website
FROM ${with_jitter}
