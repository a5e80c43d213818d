-- The rows of `placed` with their coordinates blurred by steps, for the seed 42 and their row_key.
SELECT *,
       'key:' || left(sha256('42'), 32) || '|' || row_key AS draw,
       latitude + if(sha256(draw || '|latitude') < '8', -1, 1) * (lat_steps * 10 / 111.139)
           AS moved_latitude,
       longitude + if(sha256(draw || '|longitude') < '8', -1, 1) * (lon_steps * 10 / 111.139)
           AS moved_longitude,
       round(moved_latitude, 6) AS blurred_latitude,
       round(moved_longitude, 6) AS blurred_longitude
FROM ${with_steps}
