SELECT 'accounts' AS table_name, count(*) AS rows_written FROM accounts
UNION ALL SELECT 'account_roles', count(*) FROM account_roles
UNION ALL SELECT 'account_groups', count(*) FROM account_groups
