-- uses: ddl_event_filter
SELECT event_seq, db_id, object_id, object_name, server_name, login_name, application_name,
       transaction_id, object_type, operation, start_time AS change_time
FROM ddl_event_filter
JOIN (VALUES (8272, 'P'), (8277, 'U'), (8278, 'V'), (17993, 'IF'), (18004, 'TF'), (20038, 'FN'),
             (22868, 'TT')) types (object_type_code, object_type) USING (object_type_code)
JOIN (VALUES (46, 'CREATE'), (47, 'DROP'), (164, 'ALTER')) operations (event_class, operation)
    USING (event_class)
