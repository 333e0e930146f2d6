-- Each object's changes over the whole trace, up to the checkpoint, and after it.
-- uses: trail_lines
WITH periods AS (
    SELECT 'whole' AS period, * FROM trail_lines
    UNION ALL
    SELECT IF(change_time > TIMESTAMP '2024-01-15', 'after', 'before'), * FROM trail_lines
)
SELECT period, db_id, name_key, object_type, db_name,
       last(object_name ORDER BY change_time, event_seq) AS object_name,
       max(object_id) AS object_id,
       max(change_time) AS last_change_time,
       last(operation ORDER BY change_time, event_seq) AS last_operation,
       last(event_seq ORDER BY change_time, event_seq) AS last_event_seq,
       string_agg(line, '' ORDER BY change_time, event_seq) AS operation_text,
       count(*) AS event_count,
       count(line) AS line_count
FROM periods
GROUP BY period, db_id, name_key, object_type, db_name
