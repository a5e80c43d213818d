WITH placed AS (FROM directory_entries WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
spots AS (
    SELECT entry_id,
           latitude + unnest([-1, -1, 1, 1]) * (lat_steps * 10 / 111.139) AS north,
           longitude + unnest([-1, 1, -1, 1]) * (lon_steps * 10 / 111.139) AS east
    FROM ${with_steps}
),
stored AS (
    SELECT row_number() OVER () AS row_no, latitude::DOUBLE AS y, longitude::DOUBLE AS x, email,
           birthday
    FROM stored_persons
),
matches AS (
    SELECT DISTINCT entry_id, row_no, email, birthday
    FROM spots JOIN stored ON y BETWEEN north - 0.001 AND north + 0.001
    WHERE abs(y - north) <= 0.00001 AND abs(x - east) <= 0.00001
)
SELECT entry_id, count(row_no) AS candidates,
       if(candidates = 1, min(email), NULL) AS email_provider,
       if(candidates = 1, min(birthday), NULL) AS age_group
FROM placed LEFT JOIN matches USING (entry_id)
GROUP BY entry_id
