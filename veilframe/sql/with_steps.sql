-- The rows of `placed` with the number of jitter steps of their latitude and longitude.
-- A coordinate of size m * 2^e hashes to m * 2^(e mod 61) modulo 2^61 - 1, with its own sign.
SELECT * EXCLUDE (finite, split, hashes, steps), steps[1] AS lat_steps, steps[2] AS lon_steps
FROM (
    SELECT *,
           [CASE WHEN isfinite(x) THEN x END FOR x IN [latitude, longitude]] AS finite,
           [{x: x, e: greatest(floor(log2(nullif(abs(x), 0)))::INT - 53, -1074)} FOR x IN finite]
               AS split,
           [sign(p.x) * ((abs(p.x) / pow(2, p.e))::HUGEINT * (1::HUGEINT << ((p.e % 61 + 61) % 61))
                         % 2305843009213693951) FOR p IN split] AS hashes,
           [((if(h = -1, -2, h) % 10 + 10) % 10)::INT FOR h IN hashes] AS steps
    FROM placed
)
