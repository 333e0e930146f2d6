SELECT source_name, last_success_time,
       IF(last_success_time >= TIMESTAMP '2024-01-30 23:00:01', 0, 1) AS is_first_run
FROM source_settings
