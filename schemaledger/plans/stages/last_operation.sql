-- uses: changes_since
SELECT DISTINCT ON (db_id, name_key, object_type)
       db_id, name_key, object_type, event_seq AS last_event_seq, operation AS last_operation
FROM changes_since
ORDER BY change_time DESC, event_seq DESC
