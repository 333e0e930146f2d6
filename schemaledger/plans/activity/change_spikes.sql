-- uses: login_events
WITH days AS (
    SELECT db_id, change_date, sum(n)::BIGINT AS event_count,
           first(login_key ORDER BY n DESC, login_key) AS top_login
    FROM (SELECT db_id, change_time::DATE AS change_date, login_key, count(*) AS n
          FROM login_events GROUP BY ALL)
    GROUP BY ALL
),
compared AS (
    SELECT db_id, change_date, event_count,
           (SELECT coalesce(sum(p.event_count), 0)::BIGINT FROM days p
            WHERE p.db_id = d.db_id AND d.change_date - p.change_date BETWEEN 1 AND 7)
               AS previous_count,
           top_login
    FROM days d
)
SELECT *
FROM compared
WHERE change_date >= (SELECT min(change_date) + 7 FROM days)
  AND event_count >= 10 AND 7 * event_count > 3 * previous_count
