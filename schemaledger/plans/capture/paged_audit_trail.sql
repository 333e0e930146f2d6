-- uses: trail_lines
SELECT db_id, name_key, object_type, page_no, max(change_time) AS last_change_time,
       coalesce(string_agg(line, '' ORDER BY change_time, event_seq), '') AS operation_text,
       count(line) AS line_count
FROM (
    SELECT *,
           (row_number() OVER (PARTITION BY db_id, name_key, object_type
                               ORDER BY change_time, event_seq) - 1) // 1000 + 1 AS page_no
    FROM trail_lines
    WHERE change_time > TIMESTAMP '2024-01-15'
)
GROUP BY db_id, name_key, object_type, page_no
