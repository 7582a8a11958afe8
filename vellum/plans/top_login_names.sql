WITH c AS (
    SELECT lower(rtrim(object_name, ' ')) AS name_key, count(DISTINCT audit_id) AS logins
    FROM settings_audit
    WHERE object_type = 2 AND event_type = 3 AND object_name IS NOT NULL
    GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY logins DESC, name_key) AS INTEGER) AS rank, name_key, logins
FROM c
ORDER BY logins DESC, name_key
LIMIT 20
