WITH RECURSIVE records AS (
    SELECT record_id, mailbox, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM ${raw_records}
),
contacts AS (
    FROM (SELECT record_id, unnest([mailbox, if(length(digits) >= 7, digits, NULL)]) AS contact
          FROM records)
    QUALIFY count(*) OVER (PARTITION BY contact) <= 25
),
links AS (
    SELECT a.record_id AS via, b.record_id FROM contacts AS a JOIN contacts AS b USING (contact)
),
reachable(record_id, origin) AS (
    SELECT record_id, record_id FROM records
    UNION
    SELECT links.record_id, origin
    FROM reachable JOIN links ON via = reachable.record_id AND origin < links.record_id
)
SELECT record_id, min(origin) AS cluster_id,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reachable
GROUP BY record_id
