SELECT record_id, gender, country, city, email_provider, age_group
FROM ${raw_records}
WHERE has_address
