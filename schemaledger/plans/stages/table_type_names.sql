-- uses: catalog_scan
SELECT db_id, object_id, object_name, coalesce(type_name, object_name) AS bare_name
FROM catalog_scan
LEFT JOIN catalog_table_types USING (db_id, object_id)
WHERE object_type = 'TT'
