WITH cells AS (
    SELECT if(latitude = 90, 89, floor(latitude))::INT AS cell_lat,
           if(longitude = 180, -180, floor(longitude))::INT AS cell_lon,
           count(*) AS user_count,
           count(*) FILTER (email = 'mailbay.example') AS provider_users
    FROM stored_persons
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY 1, 2
)
SELECT own.cell_lat, own.cell_lon, own.user_count, own.provider_users,
       sum(near.user_count)::BIGINT AS area_users,
       sum(near.provider_users) / sum(near.user_count) AS area_share
FROM cells AS own
JOIN cells AS near
  ON near.cell_lat BETWEEN own.cell_lat - 1 AND own.cell_lat + 1
 AND abs(near.cell_lon - own.cell_lon) IN (0, 1, 359)
GROUP BY ALL
