-- uses: source_plan, period_scripts, ddl_events
WITH polled AS (
    SELECT s.*, p.is_first_run, p.last_change_time AS since,
           coalesce(d.trace_enabled, false) AS is_success
    FROM source_plan p
    JOIN source_settings s USING (source_name)
    LEFT JOIN monitored_dbs d ON d.db_id = s.db_id
),
whole AS (SELECT * FROM period_scripts WHERE period = 'whole'),
changed AS (
    SELECT source_name, db_id, name_key, object_type, max(object_id) AS object_id
    FROM polled
    JOIN ddl_events USING (db_id)
    WHERE is_first_run = 0 AND change_time > since
    GROUP BY ALL
),
captured AS (
    SELECT source_name, w.last_change_time AS captured_time, source_code
    FROM polled
    JOIN whole w USING (db_id)
    WHERE is_first_run = 1
    UNION ALL
    SELECT source_name, w.last_change_time,
           IF(object_type = 'U', source_code,
              'USE ' || db_name || E'\nGO\n' || coalesce(m.definition, ''))
    FROM changed c
    JOIN whole w USING (db_id, name_key, object_type)
    LEFT JOIN catalog_modules m ON m.db_id = c.db_id AND m.object_id = c.object_id
)
SELECT source_name, db_id, is_first_run, is_success,
       count(source_code) AS update_count,
       coalesce(sum(length(source_code)), 0)::BIGINT AS script_chars,
       IF(is_success, coalesce(max(captured_time), TIMESTAMP '2024-01-30 23:59:00'),
          max(p.last_change_time)) AS last_change_time,
       IF(is_success, TIMESTAMP '2024-01-31', max(p.last_success_time)) AS last_success_time
FROM polled p
LEFT JOIN captured USING (source_name)
GROUP BY source_name, db_id, is_first_run, is_success
