-- Parsed events read on a later UTC day than they happened.
SELECT path, line, event_time, ingested_at,
       (epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0 AS lateness_seconds
FROM ({{parse_logs}})
WHERE NOT list_contains(tags, '_grokparsefailure') AND NOT list_contains(tags, '_dateparsefailure')
  AND CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) > CAST(event_time AT TIME ZONE 'UTC' AS DATE)
