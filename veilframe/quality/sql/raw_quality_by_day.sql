SELECT fetch_day,
       count(DISTINCT record_id) AS record_count,
       count(*) - record_count AS redelivered,
       count(DISTINCT record_id) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late,
       count(DISTINCT record_id) FILTER (NOT has_email) AS bad_email,
       count(DISTINCT record_id) FILTER (born IS NULL) AS bad_birthday,
       count(DISTINCT record_id) FILTER (age < 0 OR age > 125) AS odd_age,
       count(DISTINCT record_id) FILTER (coalesce(gender, '') NOT IN ('female', 'male', 'other'))
           AS odd_gender,
       count(DISTINCT record_id) FILTER (NOT has_address) AS no_address,
       count(DISTINCT record_id) FILTER (has_address AND NOT on_globe) AS bad_location
FROM ${raw_rows}
GROUP BY fetch_day
