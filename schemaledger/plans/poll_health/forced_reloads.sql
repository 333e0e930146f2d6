WITH runs AS (
    SELECT *,
           date_diff('second',
                     max(IF(is_success, date_trunc('second', update_time), NULL)) OVER earlier,
                     date_trunc('second', update_time)) AS stale,
           coalesce(stale >= 3600, true) AS reload
    FROM run_log
    WINDOW earlier AS (PARTITION BY source_id ORDER BY update_time, log_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT source_id, count(*) AS run_count, count(*) FILTER (reload) AS reload_count,
       sum(time_use)::BIGINT AS total_time_use,
       (sum(time_use) FILTER (reload))::BIGINT AS reload_time_use,
       (sum(update_count) FILTER (reload))::BIGINT AS reload_updates,
       max(stale) AS longest_stale_seconds
FROM runs
GROUP BY source_id
