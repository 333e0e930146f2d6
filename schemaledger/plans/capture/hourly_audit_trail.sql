-- uses: trail_lines
SELECT db_id, name_key, object_type, max(change_time) AS last_change_time,
       coalesce(string_agg(line, '' ORDER BY change_time, event_seq), '') AS operation_text,
       count(line) AS line_count
FROM trail_lines
WHERE change_time > TIMESTAMP '2024-01-15'
GROUP BY db_id, name_key, object_type, date_trunc('hour', change_time)
