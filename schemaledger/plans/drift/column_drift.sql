-- uses: baseline_objects, column_definitions
WITH copies AS (
    SELECT db_id, object_id, name_key, count(*) OVER (PARTITION BY name_key) AS total_copies
    FROM baseline_objects
    WHERE object_type = 'U'
    QUALIFY total_copies >= 3
),
present AS (
    SELECT db_id, name_key, lower(rtrim(d.column_name, ' ')) AS column_key,
           first(type_text || IF(is_nullable, ' null', ' not null') ORDER BY column_no) AS form
    FROM copies
    JOIN column_definitions d USING (db_id, object_id)
    JOIN catalog_columns USING (db_id, object_id, column_no)
    GROUP BY ALL
),
forms AS (
    SELECT db_id, name_key, column_key, coalesce(form, 'absent') AS actual_form, total_copies
    FROM copies
    JOIN (SELECT DISTINCT name_key, column_key FROM present) USING (name_key)
    LEFT JOIN present USING (db_id, name_key, column_key)
),
usual AS (
    SELECT DISTINCT ON (name_key, column_key)
           name_key, column_key, actual_form AS expected_form, count(*) AS expected_copies
    FROM forms
    GROUP BY name_key, column_key, actual_form
    ORDER BY count(*) DESC, actual_form
)
SELECT db_id, name_key, column_key, actual_form, expected_form, expected_copies, total_copies
FROM forms
JOIN usual USING (name_key, column_key)
WHERE actual_form <> expected_form
