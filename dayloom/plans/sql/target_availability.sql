-- Scrapes, up scrapes and availability per (instance, job).
SELECT CASE WHEN regexp_matches(labels, '[{,]instance="') THEN regexp_extract(labels, '[{,]instance="([^"]*)"', 1) END AS instance, CASE WHEN regexp_matches(labels, '[{,]job="') THEN regexp_extract(labels, '[{,]job="([^"]*)"', 1) END AS job, count(*) AS samples,
       count(*) FILTER (WHERE value = 1) AS up_samples,
       count(*) FILTER (WHERE value = 1) / count(*) AS availability
FROM metric_samples WHERE name = 'up' AND NOT isnan(value) GROUP BY 1, 2
