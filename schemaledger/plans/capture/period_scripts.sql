-- The scripted objects of each period; the two that start from nothing include untouched objects.
-- uses: period_changes, baseline_objects, table_parts
WITH captured AS (
    SELECT * FROM period_changes
    UNION ALL BY NAME
    SELECT b.*, TIMESTAMP '1900-01-01' AS last_change_time, '' AS last_operation,
           '初始化源代码' AS operation_text
    FROM (SELECT *, unnest(['whole', 'before']) AS period FROM baseline_objects) b
    ANTI JOIN period_changes USING (period, db_id, name_key, object_type)
)
SELECT c.*,
       CASE
           WHEN c.object_type <> 'U'
               THEN 'USE ' || c.db_name || E'\nGO\n' || coalesce(m.definition, '')
           WHEN t.name_key IS NULL THEN 'TABLE IS DROPPED'
           ELSE 'USE ' || c.db_name || E'\nGO\n\nCREATE TABLE ' || c.object_name
               || t.column_list || t.index_ddl || t.default_ddl
       END AS source_code
FROM captured c
LEFT JOIN catalog_modules m ON m.db_id = c.db_id AND m.object_id = c.object_id
LEFT JOIN table_parts t ON t.db_id = c.db_id AND t.name_key = c.name_key AND t.nl = chr(10)
