-- uses: catalog_scan
WITH flagged AS (
    SELECT db_id, object_id, 'column_without_object' AS rule_name
    FROM catalog_columns ANTI JOIN catalog_objects USING (db_id, object_id)
    UNION ALL
    SELECT db_id, object_id, 'index_without_object'
    FROM catalog_indexes ANTI JOIN catalog_objects USING (db_id, object_id)
    UNION ALL
    SELECT db_id, object_id, 'module_without_object'
    FROM catalog_modules ANTI JOIN catalog_objects USING (db_id, object_id)
    UNION ALL
    SELECT db_id, object_id, 'column_without_type'
    FROM catalog_columns ANTI JOIN catalog_types USING (db_id, type_code)
    UNION ALL
    SELECT db_id, object_id, 'key_without_column'
    FROM catalog_index_keys ANTI JOIN catalog_columns USING (db_id, object_id, column_no)
    UNION ALL
    SELECT db_id, object_id, 'index_without_keys'
    FROM catalog_indexes ANTI JOIN catalog_index_keys USING (db_id, object_id, index_no)
    WHERE index_no > 0
    UNION ALL
    SELECT db_id, object_id, 'table_without_columns'
    FROM catalog_scan ANTI JOIN catalog_columns USING (db_id, object_id)
    WHERE object_type = 'U'
)
SELECT *, count(*) AS row_count FROM flagged GROUP BY ALL
