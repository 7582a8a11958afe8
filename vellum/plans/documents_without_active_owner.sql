WITH u AS (
    SELECT lower(rtrim(dwstoreuser, ' ')) AS login_key, 1 AS stored, 0 AS modified, dwdocsize AS bytes, dwstoredatetime AS used FROM cabinet_docs
    UNION ALL
    SELECT lower(rtrim(dwmoduser, ' ')), 0, 1, 0, dwmoddatetime FROM cabinet_docs
)
SELECT login_key,
       CASE WHEN login_key IN (SELECT lower(rtrim(shortname, ' ')) FROM accounts WHERE shortname IS NOT NULL) THEN 'Inactive' ELSE 'Missing' END AS account_status,
       CAST(sum(stored) AS BIGINT) AS documents_stored, CAST(sum(modified) AS BIGINT) AS documents_modified,
       CAST(sum(bytes) AS BIGINT) AS bytes_stored, max(used) AS last_used
FROM u
WHERE login_key IS NOT NULL
  AND login_key NOT IN (SELECT lower(rtrim(shortname, ' ')) FROM accounts WHERE active = 1 AND shortname IS NOT NULL)
GROUP BY login_key
