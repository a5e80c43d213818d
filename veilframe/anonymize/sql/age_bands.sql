SELECT record_id, age, age_group FROM ${raw_rows}
