-- The two checks of 2026-02-15 over the warehouse customers loaded that UTC day.
WITH a AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE email IS NULL) AS nulls
  FROM warehouse_customers
  WHERE load_date >= TIMESTAMPTZ '2026-02-15 00:00:00+00' AND load_date < TIMESTAMPTZ '2026-02-16 00:00:00+00'
)
SELECT DATE '2026-02-15' AS check_date, 'customer_count' AS check_name, n > 0 AS passed, n AS records_checked FROM a
UNION ALL
SELECT DATE '2026-02-15', 'null_emails', nulls = 0, nulls FROM a
