WITH gone AS (SELECT uid FROM accounts WHERE active = 0),
t AS (
    SELECT 'accounts' AS table_name, uid FROM accounts
    UNION ALL SELECT 'account_roles', uid FROM account_roles
    UNION ALL SELECT 'account_groups', uid FROM account_groups
    UNION ALL SELECT 'task_queue', uid FROM task_queue
)
SELECT table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE uid IN (SELECT uid FROM gone)) AS rows_removed,
       count(*) - count(*) FILTER (WHERE uid IN (SELECT uid FROM gone)) AS rows_after
FROM t GROUP BY table_name
