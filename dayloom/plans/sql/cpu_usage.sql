-- CPU busy percent per instance from the idle counters' last two samples before 06:00 UTC.
WITH idle AS (
  SELECT name, labels, ts, value, row_number() OVER (PARTITION BY name, labels ORDER BY ts DESC) AS rn
  FROM metric_samples
  WHERE name = 'node_cpu_seconds_total' AND CASE WHEN regexp_matches(labels, '[{,]mode="') THEN regexp_extract(labels, '[{,]mode="([^"]*)"', 1) END = 'idle' AND NOT isnan(value)
    AND ts > TIMESTAMPTZ '2026-03-31 05:55:00+00' AND ts <= TIMESTAMPTZ '2026-03-31 06:00:00+00'
),
p AS (
  SELECT b.labels,
         CASE WHEN b.value < a.value THEN b.value ELSE b.value - a.value END
           / ((epoch_us(b.ts) - epoch_us(a.ts)) / 1000000.0) AS rate
  FROM idle b JOIN idle a ON a.name = b.name AND a.labels = b.labels AND b.rn = 1 AND a.rn = 2
)
SELECT CASE WHEN regexp_matches(labels, '[{,]instance="') THEN regexp_extract(labels, '[{,]instance="([^"]*)"', 1) END AS instance, 100.0 - 100.0 * avg(rate) AS cpu_usage_percent
FROM p WHERE CASE WHEN regexp_matches(labels, '[{,]instance="') THEN regexp_extract(labels, '[{,]instance="([^"]*)"', 1) END IS NOT NULL GROUP BY 1
