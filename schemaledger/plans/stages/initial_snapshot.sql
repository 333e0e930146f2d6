-- uses: period_changes, untouched_objects, baseline_objects
WITH known AS (
    SELECT * FROM period_changes WHERE period = 'whole'
    UNION ALL BY NAME
    SELECT * FROM untouched_objects
)
SELECT db_id, name_key, object_type, k.object_name, k.object_id, b.object_id AS live_object_id,
       last_change_time, last_operation
FROM known k
LEFT JOIN baseline_objects b USING (db_id, name_key, object_type)
