-- customer_metrics after upserting the 2026-02-15 snapshot, keys matched null-safely.
WITH s AS ({{metrics_snapshot}})
SELECT * FROM s
UNION ALL
SELECT m.* FROM customer_metrics m
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.metric_date IS NOT DISTINCT FROM m.metric_date
                  AND s.segment IS NOT DISTINCT FROM m.segment AND s.tier IS NOT DISTINCT FROM m.tier)
