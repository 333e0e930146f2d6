-- uses: baseline_objects, change_set_initial, script_export, broken_references, module_dependencies
-- uses: column_definitions, default_ddl, index_ddl, index_key_catalog
WITH RECURSIVE incomplete AS (
    SELECT db_id, object_id FROM baseline_objects ANTI JOIN catalog_columns USING (db_id, object_id)
    UNION
    SELECT db_id, object_id
    FROM catalog_columns ANTI JOIN column_definitions USING (db_id, object_id, column_no)
    UNION
    SELECT db_id, object_id FROM default_ddl d WHERE d.default_ddl = ''
    UNION
    SELECT db_id, object_id FROM index_ddl i SEMI JOIN index_key_catalog USING (db_id, object_id)
    WHERE i.index_ddl = ''
),
judged AS (
    SELECT b.db_id, b.object_id, name_key, object_type,
           CASE
               WHEN object_type <> 'U' AND coalesce(definition, '') = '' THEN 'no_code'
               WHEN object_type <> 'U'
                   AND source_code <> 'USE ' || s.db_name || E'\nGO\n' || definition
                   THEN 'wrong_code'
               WHEN object_type = 'U' AND i.db_id IS NOT NULL THEN 'incomplete_table'
               WHEN name_clashes > 0 THEN 'file_clash'
               WHEN r.db_id IS NOT NULL THEN 'broken_reference'
           END AS defect
    FROM baseline_objects b
    JOIN change_set_initial s USING (db_id, name_key, object_type)
    JOIN script_export USING (db_id, name_key, object_type)
    LEFT JOIN catalog_modules m ON m.db_id = b.db_id AND m.object_id = b.object_id
    LEFT JOIN incomplete i ON i.db_id = b.db_id AND i.object_id = b.object_id
    LEFT JOIN (SELECT DISTINCT db_id, object_id FROM broken_references) r
        ON r.db_id = b.db_id AND r.object_id = b.object_id
),
blocked AS (
    SELECT db_id, object_id, object_id AS blocker_id, [object_id] AS path
    FROM judged WHERE defect IS NOT NULL
    UNION ALL
    SELECT b.db_id, e.object_id, blocker_id, list_append(path, e.object_id)
    FROM blocked b
    JOIN module_dependencies e ON e.db_id = b.db_id AND e.target_id = b.object_id
    WHERE NOT list_contains(path, e.object_id)
)
SELECT db_id, object_id, name_key, object_type, defect,
       first(b.blocker_id ORDER BY len(path), b.blocker_id) AS blocker_id,
       (min(len(path)) - 1)::INTEGER AS blocker_distance,
       count(b.blocker_id) = 0 AS restorable
FROM judged
LEFT JOIN blocked b USING (db_id, object_id)
GROUP BY db_id, object_id, name_key, object_type, defect
