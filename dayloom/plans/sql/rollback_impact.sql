-- For each loaded day, what rolling back that day alone would delete, restore and lose.
WITH loaded AS (
  SELECT customer_id, CAST(load_date AT TIME ZONE 'UTC' AS DATE) AS day FROM warehouse_customers
), saved AS (
  SELECT DISTINCT customer_id, CAST(load_date AT TIME ZONE 'UTC' AS DATE) + 1 AS day FROM customers_backup
), days AS (
  SELECT day FROM loaded WHERE day IS NOT NULL
  UNION SELECT metric_date FROM customer_metrics WHERE metric_date IS NOT NULL
), restored AS (
  SELECT s.day, s.customer_id FROM saved s
  WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.customer_id = s.customer_id AND l.day IS DISTINCT FROM s.day)
), deleted AS (
  SELECT DISTINCT customer_id, day FROM loaded
)
SELECT CAST(d.day AS DATE) AS day,
       (SELECT count(*) FROM deleted x WHERE x.day = d.day) AS customers_deleted,
       (SELECT count(*) FROM restored r WHERE r.day = d.day) AS customers_restored,
       (SELECT count(*) FROM deleted x LEFT JOIN restored r ON r.day = x.day AND r.customer_id = x.customer_id
        WHERE x.day = d.day AND r.day IS NULL) AS customers_lost,
       (SELECT count(*) FROM customer_metrics m WHERE m.metric_date = d.day) AS metric_rows_deleted
FROM days d
