-- The stored persons after the incoming ones were appended by column name.
FROM stored_persons
UNION ALL BY NAME
SELECT * EXCLUDE (source_site)
         REPLACE (latitude::FLOAT AS latitude, longitude::FLOAT AS longitude)
FROM incoming_persons
