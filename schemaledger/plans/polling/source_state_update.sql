WITH ranked AS (
    SELECT *, lower(rtrim(source_name, ' ')) AS source_key,
           row_number() OVER (PARTITION BY source_key ORDER BY run_time DESC, run_seq DESC) AS age,
           row_number() OVER (PARTITION BY source_key, is_success
                              ORDER BY run_time DESC, run_seq DESC) AS age_in_outcome
    FROM run_results
)
SELECT s.* REPLACE (
           coalesce(r.run_time, s.last_update) AS last_update,
           IF(g.run_seq IS NULL, s.last_change_time, g.last_change_time) AS last_change_time,
           coalesce(g.run_time, s.last_success_time) AS last_success_time,
           IF(r.run_seq IS NULL, s.is_last_success, r.is_success) AS is_last_success)
FROM source_settings s
LEFT JOIN ranked r ON r.source_key = lower(rtrim(s.source_name, ' ')) AND r.age = 1
LEFT JOIN ranked g
    ON g.source_key = lower(rtrim(s.source_name, ' ')) AND g.is_success AND g.age_in_outcome = 1
