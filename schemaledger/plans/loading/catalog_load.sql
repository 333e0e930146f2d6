-- uses: catalog_scan
SELECT o.db_id, o.object_id, d.db_name, o.schema_name, o.object_name, o.object_type, t.type_name,
       (SELECT count(*) FROM catalog_columns c
        WHERE c.db_id = o.db_id AND c.object_id = o.object_id) AS column_count,
       (SELECT count(*) FROM catalog_columns c ANTI JOIN catalog_types USING (db_id, type_code)
        WHERE c.db_id = o.db_id AND c.object_id = o.object_id) AS untyped_columns,
       (SELECT count(*) FROM catalog_indexes i
        WHERE i.db_id = o.db_id AND i.object_id = o.object_id AND index_no > 0) AS index_count,
       (SELECT count(*) FROM catalog_index_keys k
        WHERE k.db_id = o.db_id AND k.object_id = o.object_id AND index_no > 0) AS key_count,
       m.definition IS NOT NULL AS has_definition
FROM catalog_scan o
LEFT JOIN monitored_dbs d USING (db_id)
LEFT JOIN catalog_table_types t USING (db_id, object_id)
LEFT JOIN catalog_modules m USING (db_id, object_id)
