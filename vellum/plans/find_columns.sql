SELECT CASE table_name WHEN 'cabinet_docs' THEN 'data' WHEN 'server_log' THEN 'server' WHEN 'host_files' THEN 'hosts' ELSE 'sys' END AS database, 'dbo' AS TABLE_SCHEMA, table_name AS TABLE_NAME, column_name AS COLUMN_NAME,
       CASE lower(data_type) WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string' WHEN 'timestamp' THEN 'timestamp_ntz' WHEN 'blob' THEN 'binary' ELSE lower(data_type) END AS DATA_TYPE
FROM information_schema.columns
WHERE lower(column_name) = 'uid' AND table_name IN ('accounts', 'access_roles', 'access_groups', 'group_roles', 'account_roles', 'account_groups', 'settings_audit', 'task_queue', 'system_settings', 'cabinet_docs', 'server_log', 'host_files')
ORDER BY TABLE_SCHEMA, TABLE_NAME
