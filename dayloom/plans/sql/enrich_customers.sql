-- Cleaned customers joined to the three tiers on id % 3 + 1 (sign kept), with derived columns.
WITH c AS ({{clean_customers}}),
tiers(tier_id, tier_name, discount) AS (
  VALUES (1, 'premium', 0.2::DOUBLE), (2, 'standard', 0.1::DOUBLE), (3, 'basic', 0.0::DOUBLE)
)
SELECT
  c.id, c.name, c.email, c.phone, c.created_at, c.updated_at, c.status, c.value,
  CAST(t.tier_id AS INTEGER) AS tier_id, t.tier_name, t.discount,
  c.value * (1 - t.discount) AS discounted_value,
  CASE WHEN c.value > 1000 THEN 'high_value' WHEN c.value > 500 THEN 'medium_value'
       ELSE 'low_value' END AS customer_segment,
  c.name || ' (ID: ' || CAST(c.id AS VARCHAR) || ')' AS full_name
FROM c
LEFT JOIN tiers t ON CAST(c.id % 3 + 1 AS INTEGER) = t.tier_id
