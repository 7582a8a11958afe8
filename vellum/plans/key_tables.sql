SELECT DISTINCT CASE table_name WHEN 'cabinet_docs' THEN 'data' WHEN 'server_log' THEN 'server' WHEN 'host_files' THEN 'hosts' ELSE 'sys' END AS DatabaseName, 'dbo' AS SchemaName, table_name AS TableName
FROM information_schema.columns
WHERE lower(column_name) = 'uid' AND table_name IN ('accounts', 'access_roles', 'access_groups', 'group_roles', 'account_roles', 'account_groups', 'settings_audit', 'task_queue', 'system_settings', 'cabinet_docs', 'server_log', 'host_files')
  AND lower(data_type) IN ('integer', 'bigint')
