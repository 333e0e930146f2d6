WITH named AS (
    SELECT o.db_id, rtrim(o.object_type, ' ') AS object_type, d.db_name, o.object_id,
           IF(lower(rtrim(o.schema_name, ' ')) = 'dbo', '', o.schema_name || '.')
               || coalesce(t.type_name, o.object_name) AS object_name
    FROM catalog_objects o
    JOIN monitored_dbs d ON d.db_id = o.db_id AND d.trace_enabled
    LEFT JOIN catalog_table_types t ON t.db_id = o.db_id AND t.object_id = o.object_id
)
SELECT db_id, lower(rtrim(object_name, ' ')) AS name_key, object_type, db_name, object_name,
       object_id
FROM named
WHERE object_type IN ('U', 'V', 'P', 'FN', 'IF', 'TF', 'TT')
QUALIFY object_id = max(object_id) OVER (PARTITION BY db_id, name_key, object_type)
