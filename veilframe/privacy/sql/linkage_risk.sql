WITH entries AS (
    SELECT *,
           2025 - year(birth_date) - (strftime(birth_date, '%m-%d') > '06-01')::INT AS age,
           floor(age / 10)::INT * 10 AS low,
           '[' || low || '-' || (low + 10) || ']' AS birthday
    FROM directory_entries
)
SELECT entry_id,
       count(stored.birthday) AS candidates,
       count(DISTINCT nullif(email, '****@****')) AS providers,
       if(providers = 1, min(nullif(email, '****@****')), NULL) AS disclosed_provider,
       if(candidates = 0, 0, 1 / candidates) AS risk
FROM entries LEFT JOIN stored_persons AS stored USING (country, city, gender, birthday)
GROUP BY entry_id
