-- The 20 most frequent ERROR messages (exact counts, ties to the smaller message).
SELECT message, count(*) AS approx_count
FROM ({{parse_logs}})
WHERE log_level = 'ERROR'
GROUP BY message
ORDER BY approx_count DESC, message ASC
LIMIT 20
