SELECT record_id, email_provider FROM ${raw_rows}
