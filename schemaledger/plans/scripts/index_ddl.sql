-- uses: table_parts
SELECT db_id, object_id, index_ddl FROM table_parts WHERE nl = chr(10)
