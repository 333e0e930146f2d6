-- uses: login_events
WITH applications AS (
    SELECT DISTINCT ON (login_key) login_key, application_name AS main_application
    FROM login_events
    WHERE application_name IS NOT NULL
    GROUP BY login_key, application_name
    ORDER BY count(*) DESC, application_name
)
SELECT login_key,
       count(*) FILTER (operation = 'CREATE') AS create_count,
       count(*) FILTER (operation = 'ALTER') AS alter_count,
       count(*) FILTER (operation = 'DROP') AS drop_count,
       count(DISTINCT db_id) AS db_count,
       count(DISTINCT (db_id, name_key, object_type)) AS object_count,
       min(change_time) AS first_change_time, max(change_time) AS last_change_time,
       main_application
FROM login_events
LEFT JOIN applications USING (login_key)
GROUP BY ALL
