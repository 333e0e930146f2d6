-- Every event with the start of its session.
-- uses: login_events
WITH marked AS (
    SELECT *,
           coalesce(change_time > lag(change_time) OVER work + INTERVAL 30 MINUTE, true) AS opens
    FROM login_events
    WINDOW work AS (PARTITION BY db_id, login_key ORDER BY change_time)
)
SELECT *,
       max(IF(opens, change_time, NULL)) OVER (PARTITION BY db_id, login_key ORDER BY change_time)
           AS session_start
FROM marked
