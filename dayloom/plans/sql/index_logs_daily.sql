-- Parsed log lines with the daily index of their event time's UTC day.
SELECT *, 'etl-logs-' || strftime(event_time AT TIME ZONE 'UTC', '%Y.%m.%d') AS index
FROM ({{parse_logs}})
