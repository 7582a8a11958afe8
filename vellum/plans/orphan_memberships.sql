WITH edges AS (
    SELECT 'account_roles' AS edge_table, uid AS from_id, rid AS to_id,
           uid IN (SELECT uid FROM accounts) AS from_ok, rid IN (SELECT rid FROM access_roles) AS to_ok
    FROM account_roles
    UNION ALL
    SELECT 'account_groups', uid, gid,
           uid IN (SELECT uid FROM accounts), gid IN (SELECT gid FROM access_groups)
    FROM account_groups
    UNION ALL
    SELECT 'group_roles', gid, rid,
           gid IN (SELECT gid FROM access_groups), rid IN (SELECT rid FROM access_roles)
    FROM group_roles
)
SELECT edge_table, from_id, to_id,
       CASE WHEN NOT from_ok AND NOT to_ok THEN 'both' WHEN NOT from_ok THEN 'from' ELSE 'to' END AS missing,
       count(*) AS copies
FROM edges
WHERE NOT (from_ok AND to_ok)
GROUP BY edge_table, from_id, to_id, from_ok, to_ok
