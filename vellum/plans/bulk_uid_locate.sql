WITH ids AS (SELECT DISTINCT uid FROM accounts WHERE active = 0), hits AS (
    SELECT uid, 'accounts' AS TableName FROM accounts
    UNION ALL SELECT uid, 'account_roles' FROM account_roles
    UNION ALL SELECT uid, 'account_groups' FROM account_groups
    UNION ALL SELECT uid, 'task_queue' FROM task_queue
)
SELECT h.uid, h.TableName, count(*) AS MatchCount
FROM hits h JOIN ids ON ids.uid = h.uid
GROUP BY h.uid, h.TableName
