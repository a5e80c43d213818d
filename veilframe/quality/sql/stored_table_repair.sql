WITH dated AS (FROM stored_persons)
SELECT gender, country, city, country_code, email, birthday, latitude, longitude,
       CASE WHEN COLUMNS('^(firstname|lastname|phone|street|streetname|buildingnumber|zipcode|image|website)$')
                 IS NOT NULL THEN '****' END
FROM ${with_repairs}
