-- Alert incidents from first firing to resolution, with the error lines logged meanwhile.
WITH told AS (
  SELECT received_at AS told_at, json_extract_string(body, '$.labels.alertname') AS alertname,
         json_extract_string(body, '$.labels.instance') AS instance,
         json_extract_string(body, '$.labels.severity') AS severity, json_extract_string(body, '$.status') AS status
  FROM alert_payloads
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), steps AS (
  SELECT *, status = 'firing' AND lag(status, 1, 'resolved') OVER w = 'resolved' AS opens,
         status = 'resolved' AND lag(status, 1, 'resolved') OVER w = 'firing' AS closes
  FROM told WHERE status IN ('firing', 'resolved')
  WINDOW w AS (PARTITION BY alertname, instance ORDER BY told_at, status)
), numbered AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (
    PARTITION BY alertname, instance ORDER BY told_at, status, opens DESC ROWS UNBOUNDED PRECEDING) AS incident
  FROM steps WHERE status = 'firing' OR closes
), incidents AS (
  SELECT alertname, instance, min(told_at) AS opened_at, min(told_at) FILTER (closes) AS resolved_at,
         count(*) FILTER (status = 'firing') AS firing_notifications,
         coalesce(bool_or(severity = 'critical') FILTER (status = 'firing'), false) AS rollback_requested
  FROM numbered GROUP BY alertname, instance, incident
), errors AS (
  SELECT event_time FROM ({{parse_logs}}) WHERE list_contains(tags, 'error')
)
SELECT i.*, (SELECT count(*) FROM errors e
             WHERE e.event_time >= i.opened_at AND (i.resolved_at IS NULL OR e.event_time < i.resolved_at)) AS error_lines
FROM incidents i
