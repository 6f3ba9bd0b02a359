-- Records processed per series over 00:00-06:00 UTC, counting through counter resets.
WITH s AS (
  SELECT labels, ts, value, lag(value) OVER (PARTITION BY labels ORDER BY ts) AS prev
  FROM metric_samples
  WHERE name = 'spark_metrics_records_processed_total' AND NOT isnan(value)
    AND ts >= TIMESTAMPTZ '2026-03-31 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-03-31 06:00:00+00'
)
SELECT labels, count(*) AS samples,
       sum(CASE WHEN prev IS NULL THEN NULL WHEN value < prev THEN value ELSE value - prev END) AS increase
FROM s GROUP BY labels HAVING count(*) >= 2
