SELECT split_part(error_desc, chr(10), 1)
           .regexp_replace('''[^'']*''', '?', 'g')
           .regexp_replace('[0-9]+', '#', 'g')
           .regexp_replace('[ \t\r]+', ' ', 'g')
           .trim(' ')
           .lower() AS signature,
       count(*) AS run_count, count(DISTINCT source_id) AS source_count,
       min(update_time) AS first_seen, max(update_time) AS last_seen, min(log_id) AS example_log_id
FROM run_log
WHERE NOT is_success OR error_count > 0
GROUP BY ALL
