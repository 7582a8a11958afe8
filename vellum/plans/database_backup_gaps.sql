WITH lines AS (
    SELECT substr(text, 30) AS rest, log_date FROM server_log
    WHERE lower(text) LIKE 'log was backed up. database: %'
), backups AS (
    SELECT DISTINCT lower(trim(split_part(rest, ',', 1))) AS database_name, log_date AS made
    FROM lines WHERE contains(rest, ',')
), gaps AS (
    SELECT *, coalesce(lead(made) OVER (PARTITION BY database_name ORDER BY made),
                       (SELECT max(log_date) FROM server_log)) AS next
    FROM backups
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY database_name
                                 ORDER BY date_diff('microsecond', made, next) DESC, made) AS place
    FROM gaps
)
SELECT database_name, count(*) AS backups, min(made) AS first_backup, max(made) AS last_backup,
       max(date_diff('microsecond', made, next)) // 1000000 AS longest_gap_seconds,
       min(CASE WHEN place = 1 THEN made END) AS gap_start
FROM ranked GROUP BY database_name
