-- uses: module_names
WITH names AS (
    SELECT db_id, object_id, lower(rtrim(parts[1], ' ')) AS missing_schema,
           lower(rtrim(parts[2], ' ')) AS missing_name
    FROM module_names
    WHERE len(parts) = 2
),
known AS (
    SELECT db_id, lower(rtrim(schema_name, ' ')) AS missing_schema,
           lower(rtrim(unnest([object_name, type_name]), ' ')) AS missing_name
    FROM catalog_objects
    LEFT JOIN catalog_table_types USING (db_id, object_id)
)
SELECT *, count(*) AS mentions
FROM names
SEMI JOIN known USING (db_id, missing_schema)
ANTI JOIN known k USING (db_id, missing_schema, missing_name)
GROUP BY ALL
