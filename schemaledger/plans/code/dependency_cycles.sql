-- uses: reachable_objects, baseline_objects
SELECT a.db_id, a.object_id, o.object_name, min(a.target_id) AS group_id, count(*) AS group_size
FROM reachable_objects a
JOIN reachable_objects b
    ON b.db_id = a.db_id AND b.object_id = a.target_id AND b.target_id = a.object_id
JOIN baseline_objects o ON o.db_id = a.db_id AND o.object_id = a.object_id
GROUP BY ALL
