-- Lines, error lines and unparsed lines per daily index and log file.
SELECT index, path, count(*) AS lines,
       count(*) FILTER (WHERE list_contains(tags, 'error')) AS error_lines,
       count(*) FILTER (WHERE list_contains(tags, '_grokparsefailure')) AS unparsed_lines
FROM ({{index_logs_daily}})
GROUP BY index, path
