WITH f AS (
    SELECT lower(regexp_extract(text, '^login failed for user ''([^'']*)''', 1, 'i')) AS login,
           CASE WHEN regexp_matches(text, '^login failed for user ''[^'']*''.*?\[client: [^\]]*\]', 'is')
                THEN trim(regexp_extract(text, '^login failed for user ''[^'']*''.*?\[client: ([^\]]*)\]', 1, 'is'), ' ') END AS client,
           log_date
    FROM server_log
    WHERE regexp_matches(text, '^login failed for user ''[^'']*''', 'i')
), h AS (
    SELECT login, client, date_trunc('hour', log_date) AS hour, count(*) AS n
    FROM f WHERE log_date IS NOT NULL
    GROUP BY ALL
)
SELECT f.login, f.client, count(*) AS failures, min(log_date) AS first_failure, max(log_date) AS last_failure,
       coalesce((SELECT max(n) FROM h WHERE h.login = f.login AND h.client IS NOT DISTINCT FROM f.client), 0) AS worst_hour_failures
FROM f
GROUP BY f.login, f.client
