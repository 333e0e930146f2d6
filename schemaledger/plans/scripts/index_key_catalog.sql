-- uses: catalog_scan
WITH indexes AS (
    SELECT i.*,
           (SELECT list(o.object_type)
            FROM catalog_scan o
            WHERE o.db_id = i.db_id AND o.parent_object_id = i.object_id
              AND lower(rtrim(o.object_name, ' ')) = lower(rtrim(i.index_name, ' '))) AS types
    FROM catalog_indexes i
    WHERE index_no > 0
)
SELECT db_id, object_id, index_no, column_no, key_no, index_name, column_name,
       CASE
           WHEN list_contains(types, 'UQ') THEN 'UNIQUE'
           WHEN list_contains(types, 'PK') THEN 'PRIMARY KEY'
           ELSE 'INDEX'
       END AS index_kind,
       IF(index_no = 1, 'CLUSTERED', 'NONCLUSTERED') AS clustering
FROM catalog_index_keys
JOIN indexes USING (db_id, object_id, index_no)
LEFT JOIN catalog_columns USING (db_id, object_id, column_no)
