WITH placed AS (SELECT record_id, record_id AS row_key, latitude, longitude FROM ${raw_rows})
SELECT record_id, lat_steps, lon_steps, blurred_latitude AS latitude, blurred_longitude AS longitude
FROM ${with_jitter}
