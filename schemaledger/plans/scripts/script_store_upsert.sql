-- Every event of the second batch is later than those of the first, so its rows win whole.
-- uses: period_scripts
SELECT db_id, name_key, object_type,
       '[' || object_type || ']' || replace(object_name, ' ', '') || '.sql' AS file_name,
       object_id, last_change_time, last_operation, operation_text, source_code
FROM period_scripts
WHERE period <> 'whole'
QUALIFY row_number() OVER (PARTITION BY db_id, name_key, object_type ORDER BY period = 'before') = 1
