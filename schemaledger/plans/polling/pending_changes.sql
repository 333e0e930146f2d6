-- uses: active_sources, ddl_events
SELECT s.source_name, s.db_id, a.last_change_time AS checkpoint_time,
       count(e.event_seq) AS pending_events,
       count(DISTINCT e.object_type || ' ' || e.name_key) AS pending_objects,
       min(e.change_time) AS oldest_change_time,
       max(e.change_time) AS newest_change_time
FROM active_sources a
JOIN source_settings s USING (source_name)
LEFT JOIN ddl_events e ON e.db_id = s.db_id AND e.change_time > a.last_change_time
GROUP BY ALL
