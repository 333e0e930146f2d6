-- uses: module_names, baseline_objects
WITH names AS (
    SELECT db_id, object_id,
           lower(rtrim(IF(len(parts) = 2 AND lower(parts[1]) = 'dbo', parts[2],
                          array_to_string(parts, '.')), ' ')) AS name_key
    FROM module_names
    WHERE len(parts) <= 2
)
SELECT db_id, n.object_id, b.object_id AS target_id, b.object_type AS target_type,
       count(*) AS mentions
FROM names n
JOIN baseline_objects b USING (db_id, name_key)
WHERE n.object_id <> b.object_id
GROUP BY ALL
