-- uses: ddl_events, baseline_objects
WITH traced AS (
    SELECT db_id, name_key, object_type,
           last(operation ORDER BY change_time, event_seq) FILTER (NOT is_later) AS last_before,
           first(operation ORDER BY change_time, event_seq) AS first_ever,
           max(change_time) FILTER (NOT is_later) AS known_since,
           count(*) FILTER (is_later) AS later_events
    FROM (SELECT *, change_time > TIMESTAMP '2024-01-15' AS is_later FROM ddl_events)
    GROUP BY ALL
)
SELECT db_id, name_key, object_type,
       CASE
           WHEN last_before IS NOT NULL THEN 'earlier_event'
           WHEN first_ever IS NOT NULL THEN 'later_event'
           ELSE 'catalog'
       END AS evidence,
       known_since, coalesce(later_events, 0) AS later_events, object_id IS NOT NULL AS in_catalog
FROM traced
FULL JOIN baseline_objects USING (db_id, name_key, object_type)
WHERE IF(last_before IS NULL, first_ever IS DISTINCT FROM 'CREATE', last_before <> 'DROP')
