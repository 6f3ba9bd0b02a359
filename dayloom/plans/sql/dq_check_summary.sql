-- Check passes by check name at 2026-03-31 06:00 UTC.
SELECT CASE WHEN regexp_matches(labels, '[{,]check_name="') THEN regexp_extract(labels, '[{,]check_name="([^"]*)"', 1) END AS check_name, sum(value) AS passed_sum
FROM ({{instant_values}}) WHERE name = 'dq_checks_passed' GROUP BY 1
