-- uses: baseline_objects, table_parts
WITH members AS (
    SELECT db_id, min(db_id) OVER (PARTITION BY lower(rtrim(db_name, ' '))) AS base_db_id
    FROM monitored_dbs
    WHERE trace_enabled
    QUALIFY db_id <> base_db_id
),
texts AS (
    SELECT b.db_id, b.name_key, b.object_type,
           replace(IF(b.object_type = 'U',
                      'CREATE TABLE ' || t.object_name || column_list || index_ddl || default_ddl,
                      coalesce(m.definition, '')),
                   E'\r\n', E'\n') AS text
    FROM baseline_objects b
    LEFT JOIN catalog_modules m ON m.db_id = b.db_id AND m.object_id = b.object_id
    LEFT JOIN table_parts t ON t.db_id = b.db_id AND t.object_id = b.object_id AND t.nl = chr(10)
),
own AS (SELECT * FROM members JOIN texts USING (db_id)),
base AS (
    SELECT m.*, t.name_key, t.object_type, t.text
    FROM members m
    JOIN texts t ON t.db_id = m.base_db_id
)
SELECT db_id, name_key, object_type, base_db_id,
       CASE WHEN base.text IS NULL THEN 'added' WHEN own.text IS NULL THEN 'missing'
            ELSE 'changed' END AS difference
FROM own
FULL JOIN base USING (db_id, base_db_id, name_key, object_type)
WHERE own.text IS DISTINCT FROM base.text
