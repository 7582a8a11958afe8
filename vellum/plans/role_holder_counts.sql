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
), per_uid AS (
    SELECT role_key, uid, min(name) AS RoleName, max(CASE WHEN direct THEN 1 ELSE 0 END) AS d, max(CASE WHEN direct THEN 0 ELSE 1 END) AS g
    FROM grants GROUP BY role_key, uid
)
SELECT min(p.RoleName) AS RoleName, CAST(sum(d) AS BIGINT) AS direct_holders, CAST(sum(g) AS BIGINT) AS group_holders,
       count(*) AS holders, count(*) FILTER (WHERE a.active = 1) AS active_holders
FROM per_uid p LEFT JOIN accounts a ON a.uid = p.uid
GROUP BY p.role_key
