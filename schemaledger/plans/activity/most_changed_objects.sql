-- uses: login_events
WITH counted AS (
    SELECT db_id, name_key, object_type, count(*) AS event_count,
           count(DISTINCT nullif(login_key, '')) AS login_count,
           count(*) FILTER (operation = 'CREATE' AND previous = 'DROP') AS rebuild_count
    FROM (SELECT *, lag(operation) OVER (PARTITION BY db_id, name_key, object_type
                                         ORDER BY change_time, event_seq) AS previous
          FROM login_events)
    GROUP BY ALL
)
SELECT db_id,
       (row_number() OVER (PARTITION BY db_id
                           ORDER BY event_count DESC, name_key, object_type))::INT
           AS churn_rank,
       name_key, object_type, event_count, login_count, rebuild_count,
       event_count / sum(event_count) OVER (PARTITION BY db_id) AS db_share
FROM counted
QUALIFY churn_rank <= 5
