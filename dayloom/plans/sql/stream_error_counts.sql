-- Error lines per five-minute event-time window and file over all log lines.
SELECT to_timestamp(floor(epoch(event_time) / 300) * 300) AS window_start, path, count(*) AS error_lines
FROM ({{parse_logs}})
WHERE list_contains(tags, 'error')
GROUP BY 1, 2
