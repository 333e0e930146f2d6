SELECT log_id, source_name, is_success, time_use, update_count, error_count, error_desc,
       update_time, run_log.last_change_time
FROM run_log
LEFT JOIN source_settings USING (source_id)
