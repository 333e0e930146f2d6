-- uses: reachable_objects, module_dependencies, baseline_objects
WITH RECURSIVE blocked AS (
    SELECT r.db_id, r.object_id
    FROM reachable_objects r
    JOIN reachable_objects c ON c.db_id = r.db_id AND c.object_id = r.target_id
    WHERE c.object_id = c.target_id
),
edges AS (SELECT * FROM module_dependencies ANTI JOIN blocked USING (db_id, object_id)),
walks AS (
    SELECT db_id, object_id, 0 AS length
    FROM baseline_objects ANTI JOIN blocked USING (db_id, object_id)
    UNION
    SELECT e.db_id, e.object_id, w.length + 1
    FROM walks w
    JOIN edges e ON e.db_id = w.db_id AND e.target_id = w.object_id
)
SELECT db_id, object_id, object_name, object_type, max(length) AS wave
FROM baseline_objects
LEFT JOIN walks USING (db_id, object_id)
GROUP BY ALL
