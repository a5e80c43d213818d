SELECT record_id, gender, born AS birth_date, country
FROM ${raw_rows}
WHERE gender = 'female' AND born >= DATE '1950-01-01'
