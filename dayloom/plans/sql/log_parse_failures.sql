-- Pattern and date failures per log file, and their share of its lines.
WITH p AS ({{parse_logs}}),
g AS (
  SELECT path, count(*) AS lines,
         count(*) FILTER (WHERE list_contains(tags, '_grokparsefailure')) AS pattern_failures,
         count(*) FILTER (WHERE list_contains(tags, '_dateparsefailure')) AS date_failures
  FROM p GROUP BY path
)
SELECT *, (pattern_failures + date_failures) / lines AS failure_rate FROM g
