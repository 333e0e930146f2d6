-- Each object that a module leads to over one or more references.
-- uses: module_dependencies
WITH RECURSIVE reach AS (
    SELECT db_id, object_id, target_id FROM module_dependencies
    UNION
    SELECT r.db_id, r.object_id, e.target_id
    FROM reach r
    JOIN module_dependencies e ON e.db_id = r.db_id AND e.object_id = r.target_id
)
SELECT * FROM reach
