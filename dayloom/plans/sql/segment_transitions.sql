-- Known customers counted by their segment and tier before and after the upsert.
WITH s AS ({{shaped_source}})
SELECT t.customer_segment AS from_segment, s.customer_segment AS to_segment,
       t.tier_name AS from_tier, s.tier_name AS to_tier, count(*) AS customers
FROM s JOIN warehouse_customers t ON s.customer_id = t.customer_id
GROUP BY ALL
