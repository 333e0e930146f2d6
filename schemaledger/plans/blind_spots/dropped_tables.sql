-- uses: changes_since, changed_objects, baseline_objects
WITH drops AS (
    SELECT DISTINCT ON (db_id, name_key, object_type) *
    FROM changes_since
    WHERE operation = 'DROP'
    ORDER BY change_time DESC, event_seq DESC
)
SELECT db_id, name_key, c.object_name, last_change_time, last_operation,
       change_time AS dropped_at, login_name AS dropped_by
FROM changed_objects c
ANTI JOIN baseline_objects USING (db_id, name_key, object_type)
LEFT JOIN drops USING (db_id, name_key, object_type)
WHERE object_type = 'U'
