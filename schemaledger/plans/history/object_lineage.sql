-- uses: ddl_events
WITH RECURSIVE named AS (
    SELECT e.*, lower(rtrim(t.object_name, ' ')) AS name
    FROM ddl_events e
    JOIN (SELECT DISTINCT event_seq, object_name FROM trace_events) t USING (event_seq)
),
identities AS (SELECT DISTINCT db_id, object_type, name, object_id FROM named),
links AS (
    SELECT DISTINCT db_id, object_type, a.name, b.name AS other_name
    FROM identities a
    JOIN identities b USING (db_id, object_type, object_id)
),
reached AS (
    SELECT db_id, object_type, name, min(event_seq) AS seq FROM named GROUP BY ALL
    UNION
    SELECT db_id, object_type, other_name, seq
    FROM reached
    JOIN links USING (db_id, object_type, name)
)
SELECT lineage_id, db_id, object_type, count(*) AS event_count,
       count(DISTINCT name) AS name_count, count(DISTINCT object_id) AS id_count,
       first(name ORDER BY change_time, event_seq) AS first_name,
       last(name ORDER BY change_time, event_seq) AS last_name,
       last(operation ORDER BY change_time, event_seq) AS last_operation
FROM named
JOIN (SELECT db_id, object_type, name, min(seq) AS lineage_id FROM reached GROUP BY ALL)
    USING (db_id, object_type, name)
GROUP BY ALL
