-- uses: source_plan, catalog_scan
WITH judged AS (
    SELECT d.db_id, d.db_name, d.server_name,
           CASE
               WHEN NOT d.trace_enabled THEN 'tracing_off'
               WHEN count(s.source_name) = 0 THEN 'no_source'
               WHEN count(p.is_first_run) = 0 THEN 'all_disabled'
               WHEN min(p.is_first_run) = 1 THEN 'stale'
           END AS reason,
           max(s.last_success_time) AS last_success_time
    FROM monitored_dbs d
    LEFT JOIN source_settings s ON s.db_id = d.db_id
    LEFT JOIN source_plan p ON p.source_name = s.source_name
    GROUP BY d.db_id, d.db_name, d.server_name, d.trace_enabled
)
SELECT *,
       (SELECT count(*) FROM catalog_scan o
        WHERE o.db_id = j.db_id AND o.object_type IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TT'))
           AS object_count
FROM judged j
WHERE reason IS NOT NULL
