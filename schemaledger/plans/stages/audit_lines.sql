-- uses: changes_since
SELECT db_id, name_key, object_type, change_time, event_seq,
       '变更时间:' || strftime(change_time, '%Y-%m-%d %H:%M:%S') || ' 操作账号：' || login_name
           || ' 变更操作：' || operation || ' 服务器名称：' || server_name AS audit_line
FROM changes_since
