SELECT record_id, country, city, gender, age_group, email_provider
FROM ${raw_records}
WHERE has_address
QUALIFY count(*) OVER (PARTITION BY country, city, gender, age_group) >= 5
