WITH placed AS (
    SELECT *,
           row_number() OVER runs
               - row_number() OVER (PARTITION BY source_id, is_success ORDER BY update_time, log_id)
               AS island,
           lead(update_time) OVER runs AS next_time
    FROM run_log
    WINDOW runs AS (PARTITION BY source_id ORDER BY update_time, log_id)
)
SELECT first(log_id ORDER BY update_time, log_id) AS first_log_id, source_id,
       min(update_time) AS started_at, max(update_time) AS last_failed_at,
       count(*) AS failure_count,
       first(error_desc ORDER BY update_time, log_id) AS first_error,
       last(next_time ORDER BY update_time, log_id) AS recovered_at
FROM placed
WHERE NOT is_success
GROUP BY source_id, island
