-- uses: ddl_events
SELECT name_key, object_type, count(*) AS event_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_events
FROM ddl_events
GROUP BY name_key, object_type
QUALIFY event_estimate >= 0.004 * total_events
