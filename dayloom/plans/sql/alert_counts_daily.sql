-- Deliveries and distinct alerts per UTC day, alert name, severity and status.
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, alertname, severity, status,
       count(*) AS deliveries, count(DISTINCT fingerprint) AS distinct_alerts
FROM ({{alert_rows}})
GROUP BY ALL
