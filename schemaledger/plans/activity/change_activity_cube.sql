-- uses: ddl_events
SELECT coalesce(day, 'ALL') AS change_day, coalesce(kind, 'ALL') AS object_type,
       coalesce(verb, 'ALL') AS operation, count(*) AS event_count,
       count(DISTINCT object) AS object_count, count(DISTINCT db_id) AS db_count
FROM (SELECT strftime(change_time, '%Y-%m-%d') AS day, object_type AS kind, operation AS verb,
             db_id, (db_id, name_key, object_type) AS object
      FROM ddl_events)
GROUP BY CUBE (day, kind, verb)
HAVING count(*) > 0
