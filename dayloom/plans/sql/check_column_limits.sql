-- Enriched customers whose warehouse-shaped values break a column limit, with the reasons.
WITH e AS ({{enrich_customers}}),
r AS (
  SELECT id, list_filter([
    CASE WHEN length(full_name) > 255 THEN 'full_name' END,
    CASE WHEN length(email) > 255 THEN 'email' END,
    CASE WHEN length(phone) > 50 THEN 'phone' END,
    CASE WHEN length(status) > 50 THEN 'status' END,
    CASE WHEN length(tier_name) > 50 THEN 'tier_name' END,
    CASE WHEN length(customer_segment) > 50 THEN 'customer_segment' END,
    CASE WHEN value IS NOT NULL AND NOT coalesce(isfinite(value)
              AND abs(round(TRY_CAST(value AS DECIMAL(18,6)), 2)) < 100000000, false)
         THEN 'original_value' END,
    CASE WHEN discounted_value IS NOT NULL AND NOT coalesce(isfinite(discounted_value)
              AND abs(round(TRY_CAST(discounted_value AS DECIMAL(18,6)), 2)) < 100000000, false)
         THEN 'discounted_value' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM e
)
SELECT id, reasons FROM r WHERE len(reasons) > 0
