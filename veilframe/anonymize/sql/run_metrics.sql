SELECT count(*) AS read_records, count(address) AS anonymized_records,
       anonymized_records AS stored_records, anonymized_records AS table_rows
FROM raw_persons
