WITH persons AS (
    SELECT country, email_provider AS email, age_group AS birthday
    FROM ${raw_rows}
    WHERE has_address
)
FROM ${report_entries}
