-- A shortest path is no longer than the number of modules that lead to the table.
-- uses: baseline_objects, changed_objects, reachable_objects, module_dependencies
WITH RECURSIVE changed AS (
    SELECT b.db_id, b.object_id AS table_id, count(*) AS dependents
    FROM baseline_objects b
    SEMI JOIN changed_objects USING (db_id, name_key, object_type)
    JOIN reachable_objects r ON r.db_id = b.db_id AND r.target_id = b.object_id
    WHERE b.object_type = 'U'
    GROUP BY ALL
),
walks AS (
    SELECT db_id, table_id, dependents, table_id AS object_id, 0 AS distance FROM changed
    UNION
    SELECT w.db_id, w.table_id, w.dependents, e.object_id, w.distance + 1
    FROM walks w
    JOIN module_dependencies e ON e.db_id = w.db_id AND e.target_id = w.object_id
    WHERE w.distance < w.dependents
)
SELECT db_id, table_id, object_id AS dependent_id, object_name AS dependent_name,
       object_type AS dependent_type, min(distance) AS distance
FROM walks
JOIN baseline_objects USING (db_id, object_id)
WHERE object_id <> table_id
GROUP BY ALL
