-- Notifications sent: critical to the automation unless resolved, everything else to the team.
WITH r AS (
  SELECT *, CASE WHEN severity = 'critical' THEN 'rollback-automation' ELSE 'rollback-team' END AS receiver
  FROM ({{alert_rows}})
)
SELECT received_at, alertname, severity, status, fingerprint, receiver FROM r
WHERE receiver = 'rollback-team' OR status IS DISTINCT FROM 'resolved'
