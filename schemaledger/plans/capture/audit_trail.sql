-- uses: period_changes
SELECT db_id, name_key, object_type, operation_text, line_count
FROM period_changes
WHERE period = 'after'
