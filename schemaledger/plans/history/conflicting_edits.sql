-- uses: ddl_events
SELECT event_seq, db_id, name_key, object_type, change_time, operation, login_key,
       lag(event_seq) OVER life AS previous_event_seq,
       lag(change_time) OVER life AS previous_change_time,
       lag(login_key) OVER life AS previous_login_key
FROM (SELECT *, nullif(lower(rtrim(login_name, ' ')), '') AS login_key FROM ddl_events)
WINDOW life AS (PARTITION BY db_id, name_key, object_type ORDER BY change_time, event_seq)
QUALIFY login_key <> previous_login_key AND change_time <= previous_change_time + INTERVAL 1 HOUR
