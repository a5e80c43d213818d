WITH pages AS (FROM ${decided_pages}),
people AS (SELECT run_id, gender, birthday FROM pages JOIN ${decoded_persons} USING (response_id)),
dated AS (SELECT birthday FROM people UNION SELECT birthday_start FROM fetch_runs),
dates AS (SELECT birthday, born FROM ${with_age})
SELECT run_id, total_persons,
       (SELECT count(*) FROM people WHERE people.run_id = r.run_id) AS fetched_records,
       (SELECT count(*) FROM pages WHERE pages.run_id = r.run_id
        AND len(elements) < least(1000, total_persons - 1000 * (page_no - 1))) AS short_pages,
       (SELECT count(*) FROM people WHERE people.run_id = r.run_id
        AND people.gender <> nullif(r.gender, '')) AS wrong_gender,
       (SELECT count(*) FROM people JOIN dates USING (birthday) WHERE people.run_id = r.run_id
        AND dates.born < earliest.born) AS born_too_early
FROM fetch_runs r
LEFT JOIN dates earliest ON earliest.birthday = r.birthday_start
WHERE run_id NOT IN (SELECT run_id FROM pages WHERE problem IS NOT NULL)
