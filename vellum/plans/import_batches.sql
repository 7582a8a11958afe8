WITH d AS (
    SELECT lower(trim(dwstoreuser, ' ')) AS store_user, dwstoredatetime AS ts, dwpagecount, dwdocsize
    FROM cabinet_docs WHERE dwstoredatetime IS NOT NULL
), s AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS starts
    FROM d WINDOW w AS (PARTITION BY store_user ORDER BY ts)
), b AS (
    SELECT *, sum(starts) OVER (PARTITION BY store_user ORDER BY ts RANGE UNBOUNDED PRECEDING) AS batch FROM s
)
SELECT store_user, min(ts) AS batch_start, max(ts) AS batch_end, count(*) AS documents,
       CAST(sum(dwpagecount) AS BIGINT) AS pages, CAST(sum(dwdocsize) AS BIGINT) AS bytes,
       count(*) / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0, 0) AS FilesPerSecond
FROM b GROUP BY store_user, batch
