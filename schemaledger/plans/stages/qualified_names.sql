-- uses: ddl_event_filter
WITH named AS (
    SELECT t.event_seq, t.db_id, t.object_id, t.object_name AS bare_name,
           IF(lower(rtrim(o.schema_name, ' ')) <> 'dbo', o.schema_name || '.', '') || t.object_name
               AS object_name
    FROM ddl_event_filter t
    LEFT JOIN catalog_objects o ON o.db_id = t.db_id AND o.object_id = t.object_id
)
SELECT *, lower(rtrim(object_name, ' ')) AS name_key FROM named
