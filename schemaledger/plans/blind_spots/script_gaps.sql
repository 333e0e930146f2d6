-- uses: changed_objects, baseline_objects
SELECT c.db_id, name_key, object_type, c.object_id, b.object_id AS live_object_id,
       CASE
           WHEN b.object_id IS NULL THEN 'not_in_catalog'
           WHEN object_type = 'TT' THEN 'table_type'
           WHEN c.object_id IS DISTINCT FROM b.object_id THEN 'stale_id'
           ELSE 'no_text'
       END AS cause
FROM changed_objects c
LEFT JOIN baseline_objects b USING (db_id, name_key, object_type)
LEFT JOIN catalog_modules m ON m.db_id = c.db_id AND m.object_id = c.object_id
WHERE object_type <> 'U' AND m.definition IS NULL
