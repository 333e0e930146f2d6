-- Each name in the text of a tracked object, outside strings and comments, as a list of parts.
-- uses: baseline_objects
WITH found AS (
    SELECT db_id, object_id,
           unnest(regexp_extract_all(
               definition,
               '(?s)''[^'']*''?|--[^\n]*|/\*.*?(?:\*/|$)|'
                   || '((?:\[[^\]]*\]|[\pL\p{Nd}_@#$]+)(?:\.(?:\[[^\]]*\]|[\pL\p{Nd}_@#$]+))*)',
               1)) AS name
    FROM baseline_objects
    JOIN catalog_modules USING (db_id, object_id)
)
SELECT db_id, object_id,
       [IF(part[1] = '[', part[2:-2], part)
        FOR part IN regexp_extract_all(name, '\[[^\]]*\]|[^.]+')] AS parts
FROM found
WHERE name <> ''
