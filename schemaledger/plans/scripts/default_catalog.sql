-- uses: catalog_scan
SELECT c.db_id, c.object_id, c.column_no, c.column_name, o.object_name AS constraint_name,
       m.definition
FROM catalog_columns c
JOIN catalog_modules m ON m.db_id = c.db_id AND m.object_id = c.default_id
JOIN catalog_scan o ON o.db_id = c.db_id AND o.object_id = c.default_id
WHERE o.object_type = 'D' AND o.parent_object_id = c.object_id
