WITH last_runs AS (
    SELECT DISTINCT ON (source_id) * FROM run_log ORDER BY update_time DESC, log_id DESC
),
last_successes AS (
    SELECT DISTINCT ON (source_id) * FROM run_log WHERE is_success
    ORDER BY update_time DESC, log_id DESC
)
SELECT s.source_name, r.update_time AS last_update, r.is_success AS is_last_success,
       g.update_time AS last_success_time, g.last_change_time,
       (r.update_time IS NOT DISTINCT FROM s.last_update)
           AND (r.is_success IS NOT DISTINCT FROM s.is_last_success)
           AND (g.update_time IS NOT DISTINCT FROM s.last_success_time)
           AND (g.last_change_time IS NOT DISTINCT FROM s.last_change_time) AS in_sync
FROM source_settings s
LEFT JOIN last_runs r USING (source_id)
LEFT JOIN last_successes g USING (source_id)
