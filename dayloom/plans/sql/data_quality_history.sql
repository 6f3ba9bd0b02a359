-- The two checks for every UTC day with at least one load.
WITH a AS (
  SELECT CAST(load_date AT TIME ZONE 'UTC' AS DATE) AS d, count(*) AS n,
         count(*) FILTER (WHERE email IS NULL) AS nulls
  FROM warehouse_customers WHERE load_date IS NOT NULL GROUP BY 1
)
SELECT d AS check_date, 'customer_count' AS check_name, n > 0 AS passed, n AS records_checked FROM a
UNION ALL
SELECT d, 'null_emails', nulls = 0, nulls FROM a
