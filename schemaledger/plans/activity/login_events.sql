-- Every event with the key of its login.
-- uses: ddl_events
SELECT *, coalesce(lower(rtrim(login_name, ' ')), '') AS login_key FROM ddl_events
