-- uses: period_scripts
SELECT db_id, name_key, object_type, object_id, source_code
FROM period_scripts
WHERE period = 'after' AND object_type <> 'U'
