-- uses: baseline_objects
WITH names AS (
    SELECT *, count(*) OVER (PARTITION BY db_id, object_id) AS size
    FROM (SELECT DISTINCT db_id, object_id, lower(rtrim(column_name, ' ')) AS name
          FROM baseline_objects
          JOIN catalog_columns USING (db_id, object_id)
          WHERE object_type = 'U')
    QUALIFY size >= 5
)
SELECT db_id, a.object_id, b.object_id AS other_object_id, count(*) AS shared_columns,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM names a
JOIN names b USING (db_id, name)
WHERE a.object_id < b.object_id
GROUP BY db_id, a.object_id, b.object_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
