-- uses: period_scripts
SELECT db_id, name_key, object_name, source_code
FROM period_scripts
WHERE period = 'after' AND object_type = 'U'
