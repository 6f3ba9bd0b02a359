-- The customers zone by run date after rolling back 2026-03-10 from the backup zone.
WITH live AS (SELECT *, CAST(load_date AT TIME ZONE 'UTC' AS DATE) AS run_date FROM warehouse_customers),
bk AS (SELECT *, CAST(load_date AT TIME ZONE 'UTC' AS DATE) AS run_date FROM customers_backup)
SELECT * FROM live
WHERE run_date IS DISTINCT FROM DATE '2026-03-10' AND run_date IS DISTINCT FROM DATE '2026-03-09'
UNION ALL
SELECT * FROM bk WHERE run_date = DATE '2026-03-09'
UNION ALL
SELECT * FROM live
WHERE run_date = DATE '2026-03-09' AND NOT EXISTS (SELECT 1 FROM bk WHERE run_date = DATE '2026-03-09')
