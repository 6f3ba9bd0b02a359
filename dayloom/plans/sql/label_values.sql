-- Distinct instance label values of the CPU counters.
SELECT DISTINCT CASE WHEN regexp_matches(labels, '[{,]instance="') THEN regexp_extract(labels, '[{,]instance="([^"]*)"', 1) END AS value FROM metric_samples
WHERE name = 'node_cpu_seconds_total' AND CASE WHEN regexp_matches(labels, '[{,]instance="') THEN regexp_extract(labels, '[{,]instance="([^"]*)"', 1) END IS NOT NULL
