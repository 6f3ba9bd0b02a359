-- The 100 customers with the highest total amount, with their display names.
WITH s AS ({{customer_spend_summary}}),
top AS (
  SELECT customer_id, total_amount FROM s WHERE total_amount IS NOT NULL
  ORDER BY total_amount DESC, customer_id ASC LIMIT 100
)
SELECT CAST(row_number() OVER (ORDER BY top.total_amount DESC, top.customer_id ASC) AS INTEGER) AS rank,
       top.customer_id, top.total_amount, e.full_name
FROM top LEFT JOIN ({{enrich_customers}}) e ON e.id = top.customer_id
