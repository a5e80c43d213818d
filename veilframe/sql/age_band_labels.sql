-- Every label that de-identification can write for an age.
SELECT '[' || low || '-' || (low + 10) || ']' FROM generate_series(-10000, 10000, 10) AS bands(low)
UNION ALL
SELECT '[unknown]'
