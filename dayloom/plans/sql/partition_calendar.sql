-- Managed days 2026-01-01 to 2026-04-07 and the default partition, with loaded row counts.
WITH p AS (
  SELECT CASE WHEN CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-04-07'
              THEN strftime(transaction_date AT TIME ZONE 'UTC', '%Y-%m-%d') ELSE 'default' END AS partition
  FROM ({{loadable_transactions}})
),
cal AS (
  SELECT strftime(d, '%Y-%m-%d') AS partition
  FROM (SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-04-07', INTERVAL 1 DAY)) AS d)
  UNION ALL SELECT 'default'
)
SELECT cal.partition, CAST(count(p.partition) AS BIGINT) AS row_count
FROM cal LEFT JOIN p ON cal.partition = p.partition
GROUP BY cal.partition
