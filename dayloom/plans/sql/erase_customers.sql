-- Customers whose current raw record is deleted, and the rows that name them.
WITH ranked AS (
  SELECT id, status, row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, value DESC NULLS LAST, email DESC NULLS LAST,
             phone DESC NULLS LAST, name DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM raw_customers WHERE id IS NOT NULL
)
SELECT id AS customer_id,
       (SELECT count(*) FROM raw_customers r WHERE r.id = d.id) AS raw_rows,
       (SELECT count(*) FROM warehouse_customers w WHERE w.customer_id = d.id) AS warehouse_rows,
       (SELECT count(*) FROM customers_backup b WHERE b.customer_id = d.id) AS backup_rows,
       (SELECT count(*) FROM customer_transactions t WHERE t.customer_id = d.id) AS transactions
FROM ranked d WHERE rn = 1 AND status = 'deleted'
