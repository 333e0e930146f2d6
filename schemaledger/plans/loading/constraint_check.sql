WITH checked (table_name, row_key, column_name, rule_name, broken) AS (
    SELECT 'source_settings', source_name,
           unnest(['source_name', 'source_type', 'connection_string', 'local_path', 'vcs_type',
                   'vcs_executable', 'vcs_path']),
           'too_long',
           unnest([length(source_name) > 50, length(source_type) > 20,
                   length(connection_string) > 200, length(local_path) > 200,
                   length(vcs_type) > 200, length(vcs_executable) > 200, length(vcs_path) > 200])
    FROM source_settings
    UNION ALL
    SELECT 'source_settings', source_name, 'source_name', 'duplicate_key',
           count(*) OVER (PARTITION BY lower(rtrim(source_name, ' '))) > 1
    FROM source_settings
    UNION ALL
    SELECT 'run_results', run_seq::VARCHAR, 'source_name', 'too_long', length(source_name) > 50
    FROM run_results
    UNION ALL
    SELECT 'run_results', run_seq::VARCHAR,
           unnest(['source_name', 'is_success', 'time_use', 'update_count', 'error_count',
                   'error_desc', 'last_change_time']),
           'is_null',
           unnest([source_name IS NULL, is_success IS NULL, time_use IS NULL, update_count IS NULL,
                   error_count IS NULL, error_desc IS NULL, last_change_time IS NULL])
    FROM run_results
    UNION ALL
    SELECT 'monitored_dbs', db_id::VARCHAR, 'db_name', 'too_long', length(db_name) > 50
    FROM monitored_dbs
)
SELECT DISTINCT table_name, row_key, column_name, rule_name FROM checked WHERE broken
