-- uses: ddl_events
SELECT * FROM ddl_events WHERE change_time > TIMESTAMP '2024-01-15'
