-- uses: ddl_events
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY name_key, object_type) AS support
    FROM (SELECT DISTINCT db_id, transaction_id, name_key, object_type
          FROM ddl_events WHERE transaction_id IS NOT NULL)
)
SELECT a.name_key, a.object_type, b.name_key AS other_name_key, b.object_type AS other_type,
       count(*) AS pair_count, count(*) / a.support AS confidence,
       count(*) / a.support * (SELECT count(DISTINCT (db_id, transaction_id)) FROM entries)
           / b.support AS lift
FROM entries a
JOIN entries b USING (db_id, transaction_id)
WHERE a.name_key <> b.name_key OR a.object_type <> b.object_type
GROUP BY a.name_key, a.object_type, b.name_key, b.object_type, a.support, b.support
HAVING count(*) >= 5 AND 2 * count(*) >= a.support
