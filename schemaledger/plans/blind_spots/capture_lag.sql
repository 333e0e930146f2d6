-- uses: ddl_events
WITH polls AS (
    SELECT DISTINCT db_id, update_time
    FROM run_log
    JOIN source_settings USING (source_id)
    WHERE is_success
)
SELECT e.event_seq, e.db_id, e.change_time, p.update_time AS polled_at,
       (epoch_us(p.update_time) - epoch_us(e.change_time)) // 1000 AS lag_ms
FROM ddl_events e
ASOF LEFT JOIN polls p ON p.db_id = e.db_id AND e.change_time <= p.update_time
