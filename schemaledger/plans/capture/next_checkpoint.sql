-- uses: ddl_events, untouched_objects
WITH times AS (
    SELECT db_id, change_time FROM ddl_events
    UNION ALL
    SELECT db_id, last_change_time FROM untouched_objects
)
SELECT db_id,
       coalesce(max(change_time) FILTER (change_time > TIMESTAMP '2024-01-15'),
                TIMESTAMP '2024-01-30 23:59:00') AS incremental_checkpoint,
       coalesce(max(change_time), TIMESTAMP '2024-01-30 23:59:00') AS initial_checkpoint
FROM monitored_dbs
LEFT JOIN times USING (db_id)
WHERE trace_enabled
GROUP BY db_id
