SELECT log_id, source_id, update_time, lag(log_id) OVER runs AS previous_log_id,
       lag(last_change_time) OVER runs AS previous_checkpoint, last_change_time AS new_checkpoint,
       last_change_time = TIMESTAMP '1900-01-01' AS is_reset
FROM run_log
WHERE is_success
WINDOW runs AS (PARTITION BY source_id ORDER BY update_time, log_id)
QUALIFY new_checkpoint < previous_checkpoint
