-- Requested rollback dates: firing alerts that reach the automation, by UTC day received.
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS rollback_date, count(*) AS alerts
FROM ({{route_alerts}})
WHERE receiver = 'rollback-automation' AND status = 'firing'
GROUP BY 1
