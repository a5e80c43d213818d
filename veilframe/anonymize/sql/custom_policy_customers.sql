WITH banded AS (
    SELECT *, CASE WHEN abs(c_acctbal) < 1e15 THEN floor(c_acctbal / 1000)::BIGINT * 1000 END AS low
    FROM customer
)
SELECT c_custkey, '****' AS c_name,
       coalesce('[' || low || '-' || (low + 1000) || ']', '[unknown]') AS c_acctbal, c_mktsegment
FROM banded
