-- uses: ddl_events, baseline_objects
WITH latest AS (
    SELECT DISTINCT ON (db_id, name_key, object_type) *
    FROM ddl_events
    ORDER BY change_time DESC, event_seq DESC
)
SELECT db_id, name_key, object_type, operation AS last_operation, change_time AS last_change_time,
       'dropped_but_present' AS finding, NULL::VARCHAR AS current_name
FROM latest
SEMI JOIN baseline_objects USING (db_id, name_key, object_type)
WHERE operation = 'DROP'
UNION ALL
SELECT db_id, l.name_key, object_type, operation, change_time,
       IF(b.object_name IS NULL, 'vanished', 'renamed'), b.object_name
FROM latest l
ANTI JOIN baseline_objects USING (db_id, name_key, object_type)
LEFT JOIN baseline_objects b USING (db_id, object_id, object_type)
WHERE operation <> 'DROP'
