SELECT CAST(dwstoredatetime - INTERVAL 4 HOUR AS DATE) AS ImportDate,
       lower(trim(dwstoreuser, ' ')) AS store_user,
       count(*) AS documents, CAST(sum(dwpagecount) AS BIGINT) AS pages,
       CAST(sum(dwdocsize) AS BIGINT) AS bytes
FROM cabinet_docs
WHERE dwstoredatetime IS NOT NULL
GROUP BY 1, 2
