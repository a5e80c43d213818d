WITH dated AS (FROM incoming_persons)
SELECT gender, country, city, country_code, email, birthday, latitude, longitude,
       '****' AS firstname, '****' AS lastname, '****' AS phone, '****' AS street,
       '****' AS streetname, '****' AS buildingnumber, '****' AS zipcode, '****' AS image, source_site
FROM ${with_repairs}
