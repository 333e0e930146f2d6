-- uses: baseline_objects, ddl_events
SELECT db_id, name_key, object_type, object_name, object_id,
       TIMESTAMP '1900-01-01' AS last_change_time, '' AS last_operation,
       '初始化源代码' AS operation_text
FROM baseline_objects
ANTI JOIN ddl_events USING (db_id, name_key, object_type)
