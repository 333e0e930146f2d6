WITH typed AS (
    SELECT *,
           CASE
               WHEN type_code = 231 AND max_length = -1 THEN '[ntext]'
               WHEN type_code = 167 AND max_length = -1 THEN '[text]'
               WHEN type_code IN (59, 62, 122, 165, 167, 173, 175, 231, 239)
                   THEN format('[{}] ({})', type_name, coalesce(num_precision, 0))
               WHEN type_code IN (106, 108)
                   THEN format('[{}] ({},{})', type_name, coalesce(num_precision, 0),
                               coalesce(num_scale, 0))
               ELSE format('[{}]', type_name)
           END AS type_text
    FROM catalog_columns
    JOIN catalog_types USING (db_id, type_code)
)
SELECT db_id, object_id, column_no, column_name, type_text,
       repeat(' ', 7) || '[' || column_name || '] ' || type_text
           || IF(is_nullable, ' null', ' not null ') || IF(is_identity, ' identity', '')
           AS column_text
FROM typed
