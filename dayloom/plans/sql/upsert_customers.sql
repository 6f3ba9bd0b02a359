-- Warehouse customers after upserting every accepted enriched customer at 2026-04-01 02:00 UTC.
WITH s AS ({{shaped_source}})
SELECT coalesce(s.customer_id, t.customer_id) AS customer_id,
  CASE WHEN s.customer_id IS NOT NULL THEN s.full_name ELSE t.full_name END AS full_name,
  CASE WHEN s.customer_id IS NOT NULL THEN s.email ELSE t.email END AS email,
  CASE WHEN s.customer_id IS NOT NULL THEN s.phone ELSE t.phone END AS phone,
  CASE WHEN s.customer_id IS NOT NULL THEN s.status ELSE t.status END AS status,
  CASE WHEN s.customer_id IS NOT NULL THEN s.tier_name ELSE t.tier_name END AS tier_name,
  CASE WHEN s.customer_id IS NOT NULL THEN s.customer_segment ELSE t.customer_segment END AS customer_segment,
  CASE WHEN s.customer_id IS NOT NULL THEN s.original_value ELSE t.original_value END AS original_value,
  CASE WHEN s.customer_id IS NOT NULL THEN s.discounted_value ELSE t.discounted_value END AS discounted_value,
  CASE WHEN t.customer_id IS NOT NULL THEN t.created_at ELSE s.created_at END AS created_at,
  CASE WHEN s.customer_id IS NOT NULL THEN s.updated_at ELSE t.updated_at END AS updated_at,
  CASE WHEN s.customer_id IS NOT NULL THEN TIMESTAMPTZ '2026-04-01 02:00:00+00' ELSE t.load_date END AS load_date
FROM warehouse_customers t
FULL OUTER JOIN s ON t.customer_id = s.customer_id
