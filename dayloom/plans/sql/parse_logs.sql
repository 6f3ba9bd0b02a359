-- Log lines parsed into event time, level, message and tags; no line dropped.
WITH m AS (
  SELECT path, line, ingested_at,
         regexp_matches(line, '(?s)((\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(Z|[+-]\d{2}(?::\d{2})?)?) (INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) - (.*)') AS ok,
         regexp_extract(line, '(?s)((\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(Z|[+-]\d{2}(?::\d{2})?)?) (INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) - (.*)', 2) AS d,
         regexp_extract(line, '(?s)((\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(Z|[+-]\d{2}(?::\d{2})?)?) (INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) - (.*)', 3) AS hh,
         regexp_extract(line, '(?s)((\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(Z|[+-]\d{2}(?::\d{2})?)?) (INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) - (.*)', 4) AS mi,
         regexp_extract(line, '(?s)((\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(Z|[+-]\d{2}(?::\d{2})?)?) (INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) - (.*)', 5) AS ss,
         regexp_extract(line, '(?s)((\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(Z|[+-]\d{2}(?::\d{2})?)?) (INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) - (.*)', 6) AS frac,
         regexp_extract(line, '(?s)((\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(Z|[+-]\d{2}(?::\d{2})?)?) (INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) - (.*)', 7) AS zone,
         regexp_extract(line, '(?s)((\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(Z|[+-]\d{2}(?::\d{2})?)?) (INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) - (.*)', 8) AS lvl,
         regexp_extract(line, '(?s)((\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:[.,](\d+))?)?(Z|[+-]\d{2}(?::\d{2})?)?) (INFORMATION|Information|information|EMERGENCY|Emergency|emergency|CRITICAL|Critical|critical|WARNING|Warning|warning|NOTICE|Notice|SEVERE|Severe|notice|severe|ALERT|Alert|DEBUG|Debug|EMERG|ERROR|Emerg|Error|FATAL|Fatal|TRACE|Trace|alert|debug|emerg|error|fatal|trace|CRIT|Crit|INFO|Info|WARN|Warn|crit|info|warn|ERR|Err|err) - (.*)', 9) AS msg
  FROM log_lines
),
t AS (
  SELECT *,
    try_strptime(d || ' ' || hh || ':' || mi || ':' || CASE WHEN ss = '' THEN '00' ELSE ss END || '.'
                 || rpad(substr(frac, 1, 3), 3, '0')
                 || CASE WHEN zone = '' OR zone = 'Z' THEN '+00:00'
                         WHEN length(zone) = 3 THEN zone || ':00' ELSE zone END,
                 '%Y-%m-%d %H:%M:%S.%g%z') AS parsed
  FROM m
)
SELECT path, line, ingested_at,
  CASE WHEN ok AND parsed IS NOT NULL THEN parsed ELSE ingested_at END AS event_time,
  CASE WHEN ok THEN lvl END AS log_level,
  CASE WHEN ok THEN msg END AS message,
  CASE WHEN NOT ok THEN ['_grokparsefailure']
       ELSE list_filter([CASE WHEN lvl = 'ERROR' THEN 'error' END,
                         CASE WHEN parsed IS NULL THEN '_dateparsefailure' END], lambda x: x IS NOT NULL)
  END AS tags
FROM t
