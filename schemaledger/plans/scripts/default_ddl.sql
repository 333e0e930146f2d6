-- uses: table_parts
SELECT db_id, object_id, default_count, default_ddl FROM table_parts WHERE nl = chr(10)
