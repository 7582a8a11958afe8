WITH e AS (
    SELECT DISTINCT audit_id, lower(rtrim(object_name, ' ')) AS name_key, event_type, event_logged_date
    FROM settings_audit
    WHERE object_type = 2 AND event_type IN (3, 4) AND object_name IS NOT NULL
      AND event_logged_date IS NOT NULL
), n AS (
    SELECT *, lead(event_type) OVER w AS next_type, lead(event_logged_date) OVER w AS next_ts
    FROM e
    WINDOW w AS (PARTITION BY name_key ORDER BY event_logged_date, audit_id)
)
SELECT name_key, audit_id AS login_audit_id, event_logged_date AS login_at,
       CASE WHEN next_type = 4 THEN next_ts END AS logout_at,
       CAST(floor((epoch_us(CASE WHEN next_type = 4 THEN next_ts END) - epoch_us(event_logged_date)) / 1000000.0) AS BIGINT) AS duration_seconds
FROM n
WHERE event_type = 3
