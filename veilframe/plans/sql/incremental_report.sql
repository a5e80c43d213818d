WITH persons AS (
    SELECT country, email, birthday FROM stored_persons
    UNION ALL
    SELECT country, email_provider, age_group FROM ${raw_rows} WHERE has_address
)
FROM ${report_entries}
