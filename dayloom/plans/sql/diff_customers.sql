-- Each accepted source customer classified against the warehouse.
WITH s AS ({{shaped_source}})
SELECT s.customer_id,
  CASE WHEN t.customer_id IS NULL THEN 'insert'
       WHEN s.full_name IS NOT DISTINCT FROM t.full_name AND s.email IS NOT DISTINCT FROM t.email
        AND s.phone IS NOT DISTINCT FROM t.phone AND s.status IS NOT DISTINCT FROM t.status
        AND s.tier_name IS NOT DISTINCT FROM t.tier_name
        AND s.customer_segment IS NOT DISTINCT FROM t.customer_segment
        AND s.original_value IS NOT DISTINCT FROM t.original_value
        AND s.discounted_value IS NOT DISTINCT FROM t.discounted_value
        AND s.updated_at IS NOT DISTINCT FROM t.updated_at THEN 'unchanged'
       ELSE 'update' END AS change
FROM s LEFT JOIN warehouse_customers t ON s.customer_id = t.customer_id
