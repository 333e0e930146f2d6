-- uses: ddl_event_decode
WITH named AS (
    SELECT DISTINCT t.*, d.db_name,
           CASE WHEN lower(rtrim(o.schema_name, ' ')) <> 'dbo' THEN o.schema_name || '.' ELSE '' END
               || t.object_name AS full_name
    FROM ddl_event_decode t
    JOIN monitored_dbs d ON d.db_id = t.db_id AND d.trace_enabled
    LEFT JOIN catalog_objects o ON o.db_id = t.db_id AND o.object_id = t.object_id
    WHERE t.object_name IS NOT NULL AND rtrim(o.object_type, ' ') IS DISTINCT FROM 'S'
)
SELECT event_seq, db_id, db_name, full_name AS object_name,
       lower(rtrim(full_name, ' ')) AS name_key, object_type, object_id, change_time, operation,
       server_name, login_name, application_name, transaction_id
FROM named
