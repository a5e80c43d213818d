SELECT count(*) FILTER (birthday IN ('[60-70]', '[70-80]', '[80-90]', '[90-100]', '[100-110]'))
           AS senior_count,
       count(*) FILTER (regexp_full_match(birthday, '\[[0-9]{1,4}-[0-9]{1,4}\]')
                        AND try_cast(regexp_extract(birthday, '[0-9]+') AS INT) >= 60)
           AS all_senior_count
FROM stored_persons
WHERE email = 'mailbay.example'
