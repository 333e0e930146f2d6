-- uses: period_changes
SELECT db_id, name_key, object_type, object_name, object_id, last_change_time, last_operation,
       last_event_seq, event_count
FROM period_changes
WHERE period = 'after'
