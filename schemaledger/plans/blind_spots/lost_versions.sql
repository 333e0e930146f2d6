-- uses: object_versions, capture_lag
WITH versions AS (
    SELECT v.*, valid_to IS NOT NULL AND (polled_at IS NULL OR valid_to <= polled_at) AS lost
    FROM object_versions v
    JOIN capture_lag USING (event_seq)
    WHERE operation <> 'DROP'
)
SELECT db_id, name_key, object_type, count(*) AS version_count,
       count(*) FILTER (lost) AS lost_count, max(valid_from) FILTER (lost) AS last_lost_time
FROM versions
GROUP BY ALL
HAVING bool_or(lost)
