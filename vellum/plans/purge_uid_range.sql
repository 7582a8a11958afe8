SELECT 'account_roles' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE uid BETWEEN 1000 AND 1999) AS rows_removed,
       count(*) FILTER (WHERE uid IS NULL OR uid NOT BETWEEN 1000 AND 1999) AS rows_after
FROM account_roles
UNION ALL
SELECT 'account_groups', count(*), count(*) FILTER (WHERE uid BETWEEN 1000 AND 1999),
       count(*) FILTER (WHERE uid IS NULL OR uid NOT BETWEEN 1000 AND 1999)
FROM account_groups
UNION ALL
SELECT 'accounts', count(*), count(*) FILTER (WHERE uid BETWEEN 1000 AND 1999),
       count(*) FILTER (WHERE uid IS NULL OR uid NOT BETWEEN 1000 AND 1999)
FROM accounts
