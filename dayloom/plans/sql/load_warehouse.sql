-- customer_metrics after the 2026-04-01 load: upsert all customers, then that day's snapshot.
WITH c AS ({{upsert_customers}}),
s AS (
  SELECT DATE '2026-04-01' AS metric_date, customer_segment AS segment, tier_name AS tier,
         CAST(count(*) AS INTEGER) AS customer_count,
         CAST(sum(discounted_value) AS DECIMAL(15,2)) AS total_value,
         CAST(round(avg(CASE WHEN original_value <> 0 AND discounted_value IS NOT NULL
                             THEN (original_value - discounted_value) * 100 / original_value END), 2)
              AS DECIMAL(5,2)) AS avg_discount
  FROM c
  WHERE updated_at >= TIMESTAMPTZ '2026-03-31 00:00:00+00'
  GROUP BY customer_segment, tier_name
)
SELECT * FROM s
UNION ALL
SELECT m.* FROM customer_metrics m
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.metric_date IS NOT DISTINCT FROM m.metric_date
                  AND s.segment IS NOT DISTINCT FROM m.segment AND s.tier IS NOT DISTINCT FROM m.tier)
