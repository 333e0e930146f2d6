SELECT source_name, source_type, connection_string, local_path, vcs_type, vcs_executable, vcs_path,
       poll_interval, last_update,
       coalesce(last_change_time, TIMESTAMP '1900-01-01') AS last_change_time, last_success_time
FROM source_settings
WHERE is_enabled
