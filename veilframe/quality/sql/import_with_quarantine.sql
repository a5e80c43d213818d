SELECT source_site,
       CASE WHEN list_bool_or([value <> '****' FOR value IN [
                firstname, lastname, phone, street, streetname, buildingnumber, zipcode, image]])
                THEN 'unmasked_identifier'
            WHEN email LIKE '%@%' AND email <> '****@****' THEN 'email_not_domain'
            WHEN birthday NOT IN ${age_band_labels} THEN 'birthday_not_band'
            ELSE 'imported'
       END AS outcome,
       count(*) AS row_count
FROM incoming_persons
GROUP BY 1, 2
