-- uses: session_events
SELECT db_id, login_key, session_start, max(change_time) AS session_end, count(*) AS event_count,
       count(DISTINCT (name_key, object_type)) AS object_count,
       count(*) FILTER (operation = 'DROP') AS drop_count
FROM session_events
GROUP BY ALL
