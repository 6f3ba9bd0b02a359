-- Notification groups per receiver and alert name.
SELECT receiver, alertname, count(*) AS notifications, count(DISTINCT fingerprint) AS alerts,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({{route_alerts}})
GROUP BY receiver, alertname
