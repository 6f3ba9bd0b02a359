-- Enriched customers within the column limits, shaped as warehouse rows (no load_date).
WITH e AS ({{enrich_customers}})
SELECT id AS customer_id, full_name, email, phone, status, tier_name, customer_segment,
       CAST(round(TRY_CAST(value AS DECIMAL(18,6)), 2) AS DECIMAL(10,2)) AS original_value,
       CAST(round(TRY_CAST(discounted_value AS DECIMAL(18,6)), 2) AS DECIMAL(10,2)) AS discounted_value,
       created_at, updated_at
FROM e
WHERE id NOT IN (SELECT id FROM ({{check_column_limits}}))
