-- uses: catalog_scan, ddl_events, baseline_objects
WITH owned AS (SELECT db_id, parent_object_id AS object_id, object_type AS kind FROM catalog_scan)
SELECT db_id, object_id, object_name,
       EXISTS (SELECT 1 FROM owned o
               WHERE o.db_id = b.db_id AND o.object_id = b.object_id AND kind = 'UQ') AS has_unique,
       NOT EXISTS (SELECT 1 FROM catalog_indexes i
                   WHERE i.db_id = b.db_id AND i.object_id = b.object_id AND index_no = 1)
           AS is_heap,
       (SELECT max(change_time) FROM ddl_events e
        WHERE e.db_id = b.db_id AND e.name_key = b.name_key AND e.object_type = 'U'
          AND operation = 'CREATE') AS last_created
FROM baseline_objects b
ANTI JOIN (SELECT * FROM owned WHERE kind = 'PK') USING (db_id, object_id)
WHERE object_type = 'U'
