-- After deleting 2026-03-10: live rows plus each missing customer's latest 2026-03-09 backup row.
WITH live AS ({{delete_load}}),
cand AS (
  SELECT DISTINCT * FROM customers_backup
  WHERE load_date >= TIMESTAMPTZ '2026-03-09 00:00:00+00' AND load_date < TIMESTAMPTZ '2026-03-10 00:00:00+00'
    AND customer_id NOT IN (SELECT customer_id FROM live)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY load_date DESC, updated_at DESC NULLS LAST, full_name DESC NULLS LAST,
             email DESC NULLS LAST, phone DESC NULLS LAST, status DESC NULLS LAST,
             tier_name DESC NULLS LAST, customer_segment DESC NULLS LAST,
             original_value DESC NULLS LAST, discounted_value DESC NULLS LAST,
             created_at DESC NULLS LAST) AS rn
  FROM cand
)
SELECT * FROM live
UNION ALL
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
