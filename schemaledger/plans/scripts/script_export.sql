-- uses: period_scripts, table_parts
WITH exported AS (
    SELECT c.db_id, c.name_key, c.object_type,
           '[' || c.object_type || ']' || replace(c.object_name, ' ', '') || '.sql' AS file_name,
           CASE
               WHEN c.object_type <> 'U'
                   THEN 'USE ' || c.db_name || E'\r\nGO\r\n' || coalesce(m.definition, '')
               WHEN t.name_key IS NULL THEN 'TABLE IS DROPPED'
               ELSE 'USE ' || c.db_name || E'\r\nGO\r\n\r\nCREATE TABLE ' || c.object_name
                   || t.column_list || t.index_ddl || t.default_ddl
           END AS script
    FROM period_scripts c
    LEFT JOIN catalog_modules m ON m.db_id = c.db_id AND m.object_id = c.object_id
    LEFT JOIN table_parts t ON t.db_id = c.db_id AND t.name_key = c.name_key AND t.nl <> chr(10)
    WHERE period = 'whole'
)
SELECT db_id, name_key, object_type, file_name, strlen(script) AS size_bytes,
       sha256(script) AS sha256,
       count(*) OVER (PARTITION BY db_id, lower(file_name)) - 1 AS name_clashes
FROM exported
