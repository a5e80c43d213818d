WITH texts AS (
    SELECT record_id, city, if(has_email, email_provider, NULL) AS email,
           firstname, lastname, phone, address.street, address.zipcode
    FROM ${raw_records}
    WHERE has_address
),
lowered AS (
    SELECT record_id, translate(COLUMNS(* EXCLUDE (record_id)),
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM texts
),
kept AS (UNPIVOT lowered ON city, email INTO NAME kept_field VALUE kept_text)
SELECT record_id, kept_field, masked_field
FROM (UNPIVOT kept ON firstname, lastname, phone, street, zipcode
      INTO NAME masked_field VALUE identifier)
WHERE length(identifier) >= 4 AND contains(kept_text, identifier)
