WITH m AS (
    SELECT log_date,
           regexp_extract(text, '(?i:listening on).*?\[\s*(?:''([^'']*)''|([^\s''\]]+))\s+<(ipv4|ipv6)>\s+(\d+)\s*\]',
                          ['q', 'bare', 'proto', 'port']) AS p
    FROM server_log
    WHERE regexp_matches(text, '(?i:listening on).*?\[\s*(?:''([^'']*)''|([^\s''\]]+))\s+<(ipv4|ipv6)>\s+(\d+)\s*\]')
)
SELECT CASE WHEN p.bare <> '' THEN p.bare ELSE p.q END AS address, p.proto AS protocol,
       TRY_CAST(p.port AS INTEGER) AS port, min(log_date) AS first_seen, max(log_date) AS last_seen,
       count(*) AS lines
FROM m GROUP BY 1, 2, 3
