-- uses: changes_since
SELECT db_id, name_key, object_type, max(object_id) AS object_id,
       max(change_time) AS last_change_time
FROM changes_since
GROUP BY ALL
