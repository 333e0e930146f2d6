-- uses: ddl_event_filter, catalog_scan
SELECT *
FROM ddl_event_filter t
WHERE NOT EXISTS (
    SELECT 1 FROM catalog_scan o
    WHERE o.db_id = t.db_id AND o.object_id = t.object_id AND o.object_type = 'S'
)
