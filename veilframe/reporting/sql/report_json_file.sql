WITH persons AS (FROM stored_persons)
FROM ${report_entries}
