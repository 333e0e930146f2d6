-- uses: index_key_catalog
WITH indexes AS (
    SELECT db_id, object_id, index_no, index_name, index_kind, clustering,
           list(column_no ORDER BY key_no, column_no) FILTER (key_no > 0) AS keys,
           list(column_no) AS held
    FROM index_key_catalog
    GROUP BY ALL
)
SELECT db_id, object_id, a.index_no, b.index_no AS covering_index_no, a.index_name,
       b.index_name AS covering_index_name, a.keys = b.keys AS same_keys
FROM indexes a
JOIN indexes b USING (db_id, object_id)
WHERE a.index_no <> b.index_no AND a.index_kind = 'INDEX' AND a.clustering = 'NONCLUSTERED'
  AND a.keys = b.keys[1:len(a.keys)]
  AND (b.clustering = 'CLUSTERED' OR list_has_all(b.held, a.held))
