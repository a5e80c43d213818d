WITH moved AS (
    SELECT record_id, latitude, longitude,
           [sha256(concat_ws('|', 'key:' || left(sha256('42'), 32), record_id, axis))
            FOR axis IN ['latitude', 'longitude']] AS digests,
           [2 * (('0x' || left(digest, 13))::BIGINT::DOUBLE + 0.5) / pow(16, 13) - 1
            FOR digest IN digests] AS offsets,
           latitude + offsets[1] * (10 / 111.139) AS north,
           longitude + offsets[2] * (10 / 111.139) AS east
    FROM ${raw_records}
)
SELECT record_id,
       CASE WHEN abs(latitude) <= 90 THEN round(least(90, greatest(-90, north)), 6) END AS latitude,
       CASE WHEN abs(longitude) <= 180 THEN round(east - 360 * floor((east + 180) / 360), 6) END
           AS longitude
FROM moved
