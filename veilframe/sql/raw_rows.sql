-- Every row of raw_persons, copies included, with what the queries derive from it.
WITH dated AS (FROM raw_persons)
SELECT *,
       address.country, address.city, address.latitude, address.longitude,
       address IS NOT NULL AS has_address,
       coalesce(abs(address.latitude) <= 90 AND abs(address.longitude) <= 180, false) AS on_globe,
       coalesce(len(string_split(email, '@')) = 2, false) AS has_email,
       if(has_email, split_part(email, '@', 2), '****@****') AS email_provider,
       email_provider = 'mailbay.example' AS uses_provider,
       translate(trim(email, e' \t\r\n'),
                 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_email,
       if(regexp_full_match(plain_email, '[^@]+@[^@]+'), plain_email, NULL) AS mailbox,
       (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day
FROM ${with_age}
