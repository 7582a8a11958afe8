WITH m AS (
    SELECT DISTINCT ag.uid, ag.gid, a.active
    FROM account_groups ag JOIN accounts a ON a.uid = ag.uid
)
SELECT g.gid, g.name, g.active,
       count(m.uid) AS members,
       count(m.uid) FILTER (WHERE m.active = 1) AS active_members
FROM access_groups g LEFT JOIN m ON m.gid = g.gid
GROUP BY g.gid, g.name, g.active
