SELECT r.*, s.source_id,
       CASE
           WHEN s.source_name IS NULL THEN 'unknown_source'
           WHEN s.source_id IS NULL THEN 'no_source_id'
           WHEN r.is_success IS NULL OR r.time_use IS NULL OR r.update_count IS NULL
               OR r.error_count IS NULL OR r.error_desc IS NULL OR r.last_change_time IS NULL
               THEN 'null_value'
       END AS reason
FROM run_results r
LEFT JOIN source_settings s ON lower(rtrim(s.source_name, ' ')) = lower(rtrim(r.source_name, ' '))
QUALIFY row_number() OVER (PARTITION BY r.run_seq ORDER BY s.source_name) = 1
