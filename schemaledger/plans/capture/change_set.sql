-- uses: period_scripts
SELECT db_id, name_key, db_name, replace(object_name, ' ', '') AS object_name, object_type,
       object_id, last_change_time, last_operation, operation_text, source_code
FROM period_scripts
WHERE period = 'after'
