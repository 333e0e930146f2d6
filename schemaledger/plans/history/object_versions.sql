-- uses: ddl_events
SELECT event_seq, db_id, name_key, object_type, row_number() OVER life AS version_no, operation,
       object_id, login_name, change_time AS valid_from, lead(change_time) OVER life AS valid_to,
       lead(event_seq) OVER life IS NULL AND operation <> 'DROP' AS is_current
FROM ddl_events
WINDOW life AS (PARTITION BY db_id, name_key, object_type ORDER BY change_time, event_seq)
