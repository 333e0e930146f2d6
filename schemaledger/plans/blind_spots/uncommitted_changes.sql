-- uses: ddl_events
SELECT e.event_seq, e.db_id, e.transaction_id, e.name_key, e.object_type, e.operation,
       e.change_time, IF(count(t.event_seq) = 0, 'open', 'rolled_back') AS outcome,
       min(t.start_time) FILTER (t.event_subclass = 2) AS rollback_time
FROM ddl_events e
LEFT JOIN trace_events t
    ON t.db_id = e.db_id AND t.transaction_id = e.transaction_id
   AND t.event_class IN (46, 47, 164) AND t.event_subclass IN (1, 2)
WHERE e.transaction_id IS NOT NULL
GROUP BY ALL
HAVING max(t.event_subclass) IS DISTINCT FROM 1
