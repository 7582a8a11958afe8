WITH months AS (
    SELECT CAST(date_trunc('month', event_logged_date) AS DATE) AS event_month, audit_id,
           coalesce(event_logged_date < TIMESTAMP '2025-03-01', false) AS leaves
    FROM settings_audit
)
SELECT event_month, count(*) AS rows_before,
       count(DISTINCT CASE WHEN leaves THEN audit_id END) AS archived,
       count(*) FILTER (WHERE leaves) - count(DISTINCT CASE WHEN leaves THEN audit_id END) AS copies_dropped,
       count(*) FILTER (WHERE NOT leaves) AS rows_kept
FROM months GROUP BY event_month
