WITH live_roles AS (
    SELECT rid, name FROM access_roles WHERE active = 1 AND name IS NOT NULL
), direct AS (
    SELECT ar.uid, r.name, TRUE AS direct
    FROM account_roles ar JOIN live_roles r ON ar.rid = r.rid
    WHERE ar.uid IN (SELECT uid FROM accounts)
), group_role_names AS (
    SELECT DISTINCT gr.gid, r.name
    FROM group_roles gr JOIN live_roles r ON gr.rid = r.rid
    WHERE gr.gid IN (SELECT gid FROM access_groups WHERE active = 1)
), via AS (
    SELECT ag.uid, g.name, FALSE AS direct
    FROM account_groups ag JOIN group_role_names g ON ag.gid = g.gid
    WHERE ag.uid IN (SELECT uid FROM accounts)
), grants AS (
    SELECT uid, lower(rtrim(name, ' ')) AS role_key, name, direct FROM direct
    UNION ALL
    SELECT uid, lower(rtrim(name, ' ')), name, direct FROM via
), effective AS (
    SELECT uid, min(name) AS RoleName FROM grants GROUP BY uid, role_key
), role_summary AS (
    SELECT uid,
           string_agg(RoleName, '; ' ORDER BY RoleName) AS AllRoles,
           CAST(max(CASE WHEN lower(rtrim(RoleName, ' ')) = 'administrator' THEN 1 ELSE 0 END) AS INTEGER) AS IsAdministrator,
           CAST(max(CASE WHEN lower(rtrim(RoleName, ' ')) = 'designer' THEN 1 ELSE 0 END) AS INTEGER) AS IsDesigner
    FROM effective GROUP BY uid
), classes AS (
    SELECT a.uid,
           CASE WHEN a.active = 1 THEN 'Active' ELSE 'Inactive' END AS UserStatus,
           CASE WHEN coalesce(r.IsAdministrator, 0) = 1 AND coalesce(r.IsDesigner, 0) = 1 THEN 'Admin / Designer'
                WHEN coalesce(r.IsAdministrator, 0) = 1 THEN 'Admin'
                WHEN coalesce(r.IsDesigner, 0) = 1 THEN 'Designer'
                ELSE 'User' END AS AccountType,
           CAST(coalesce(r.IsAdministrator, 0) AS INTEGER) AS IsAdministrator,
           CAST(coalesce(r.IsDesigner, 0) AS INTEGER) AS IsDesigner
    FROM accounts a LEFT JOIN role_summary r ON a.uid = r.uid
)
SELECT uid, UserStatus, AccountType, IsAdministrator, IsDesigner FROM classes
