-- uses: ddl_events
WITH marked AS (
    SELECT event_seq, db_id, name_key, object_type, change_time,
           max(change_time) OVER (PARTITION BY db_id ORDER BY event_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS high_water_time
    FROM ddl_events
)
SELECT *, (epoch_us(high_water_time) - epoch_us(change_time)) // 1000 AS lateness_ms
FROM marked
WHERE change_time <= high_water_time
