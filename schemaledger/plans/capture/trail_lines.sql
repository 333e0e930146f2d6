-- Every event with its escaped line of the audit trail.
-- uses: ddl_events
SELECT *,
       replace(replace(replace(replace(
           '变更时间:' || strftime(change_time, '%Y-%m-%d %H:%M:%S') || ' 操作账号：' || login_name
               || ' 变更操作：' || operation || ' 服务器名称：' || server_name,
           '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), chr(13), '&#x0D;') || chr(10) AS line
FROM ddl_events
