SELECT run_id, page_no, persons.* EXCLUDE (response_id)
FROM ${retried_pages} JOIN ${decoded_persons} AS persons USING (response_id)
