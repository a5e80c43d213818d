-- The rows of `texts` with their json_text parsed, or null where it isn't strict JSON.
-- DuckDB by itself also accepts NaN, Infinity and trailing commas outside of strings.
SELECT * EXCLUDE (json_text),
       CASE WHEN json_valid(json_text)
                 AND NOT regexp_matches(regexp_replace(json_text, '"([^"\\]|\\.)*"', '0', 'g'),
                                        '(?i)nan|inf|,\s*[\]}]')
            THEN json_text::JSON
       END AS parsed
FROM texts
