WITH d AS (
    SELECT DISTINCT audit_id, object_type, event_type, CAST(event_logged_date AS DATE) AS event_day
    FROM settings_audit
)
SELECT 'detail' AS level, event_day, object_type, event_type, count(*) AS events
FROM d GROUP BY event_day, object_type, event_type
UNION ALL
SELECT 'day', event_day, NULL, NULL, count(*) FROM d GROUP BY event_day
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*) FROM d
