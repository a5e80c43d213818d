WITH counts AS (
    SELECT count(*) FILTER (list_bool_or([value <> '****' FOR value IN [
               firstname, lastname, phone, street, streetname, buildingnumber, zipcode, image,
               website]])) AS unmasked_identifier,
           count(*) FILTER (email LIKE '%@%' AND email <> '****@****') AS email_not_domain,
           count(*) FILTER (birthday NOT IN ${age_band_labels}) AS birthday_not_band,
           count(*) FILTER (abs(latitude) > 90 OR abs(longitude) > 180) AS coordinate_out_of_range,
           count(*) FILTER (list_count([
               gender, p.country, city, p.country_code, email, birthday, latitude::VARCHAR,
               longitude::VARCHAR, firstname, lastname, phone, street, streetname, buildingnumber,
               zipcode, image, website]) < 17) AS missing_value,
           count(*) FILTER (p.country IS NOT NULL AND known.country IS NULL) AS unknown_country,
           count(*) FILTER (p.country_code <> known.country_code) AS code_mismatch
    FROM stored_persons AS p LEFT JOIN countries AS known ON p.country = known.country
)
SELECT check_name, failed_rows, failed_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE failed_rows)
