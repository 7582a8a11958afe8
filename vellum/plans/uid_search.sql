SELECT * FROM (
    SELECT 'sys' AS DatabaseName, 'dbo' AS SchemaName, 'accounts' AS TableName, count(*) AS MatchCount
    FROM accounts WHERE uid = 3
    UNION ALL
    SELECT 'sys', 'dbo', 'account_roles', count(*) FROM account_roles WHERE uid = 3
    UNION ALL
    SELECT 'sys', 'dbo', 'account_groups', count(*) FROM account_groups WHERE uid = 3
    UNION ALL
    SELECT 'sys', 'dbo', 'task_queue', count(*) FROM task_queue WHERE uid = 3
) WHERE MatchCount > 0
