-- Metrics of 2026-02-15 over warehouse customers updated since 2026-02-14 00:00 UTC.
SELECT DATE '2026-02-15' AS metric_date, customer_segment AS segment, tier_name AS tier,
       CAST(count(*) AS INTEGER) AS customer_count,
       CAST(sum(discounted_value) AS DECIMAL(15,2)) AS total_value,
       CAST(round(avg(CASE WHEN original_value <> 0 AND discounted_value IS NOT NULL
                           THEN (original_value - discounted_value) * 100 / original_value END), 2)
            AS DECIMAL(5,2)) AS avg_discount
FROM warehouse_customers
WHERE updated_at >= TIMESTAMPTZ '2026-02-14 00:00:00+00'
GROUP BY customer_segment, tier_name
