SELECT lower(trim(dwextension, ' ')) AS extension, count(*) AS documents,
       CAST(sum(dwpagecount) AS BIGINT) AS pages, CAST(sum(dwdocsize) AS BIGINT) AS bytes,
       max(dwdocsize) AS largest
FROM cabinet_docs
GROUP BY 1
