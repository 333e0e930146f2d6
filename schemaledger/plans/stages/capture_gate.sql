-- uses: ddl_event_filter
SELECT t.*, d.db_name
FROM ddl_event_filter t
JOIN monitored_dbs d ON d.db_id = t.db_id AND d.trace_enabled
