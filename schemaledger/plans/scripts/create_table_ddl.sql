-- uses: table_parts
SELECT db_id, object_id, object_name, 'CREATE TABLE ' || object_name || column_list AS table_ddl
FROM table_parts
WHERE nl = chr(10)
