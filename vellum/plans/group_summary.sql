WITH m AS (
    SELECT DISTINCT uid, gid FROM account_groups WHERE uid IN (SELECT uid FROM accounts)
)
SELECT m.uid, string_agg(g.name, '; ' ORDER BY g.name) AS AllGroups
FROM m JOIN access_groups g ON m.gid = g.gid AND g.active = 1
GROUP BY m.uid
