-- uses: trail_lines
SELECT IF(change_time = change_time::DATE, change_time, change_time::DATE + INTERVAL 1 DAY)
           AS poll_time,
       db_id, name_key, object_type,
       max(object_id) AS object_id,
       max(change_time) AS last_change_time,
       last(operation ORDER BY change_time, event_seq) AS last_operation,
       string_agg(line, '' ORDER BY change_time, event_seq) AS operation_text,
       count(*) AS event_count
FROM trail_lines
GROUP BY ALL
