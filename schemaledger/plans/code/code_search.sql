-- uses: baseline_objects
WITH lines AS (
    SELECT db_id, object_id, object_name,
           generate_subscripts(string_split(definition, chr(10)), 1)::INT AS line_no,
           unnest(string_split(definition, chr(10))) AS line
    FROM baseline_objects
    JOIN catalog_modules USING (db_id, object_id)
)
SELECT db_id, object_id, line_no, term, object_name, regexp_replace(line, '\r$', '') AS line_text
FROM lines
JOIN (VALUES ('nolock'), ('sp_executesql'), ('select *'), ('cursor for')) terms (term)
    ON contains(lower(line), term)
