-- uses: resolve_source_ids
SELECT * FROM run_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM run_log)
           + row_number() OVER (ORDER BY run_time, run_seq),
       source_id, is_success, time_use, update_count, error_count, error_desc, last_change_time,
       run_time
FROM resolve_source_ids
WHERE reason IS NULL
