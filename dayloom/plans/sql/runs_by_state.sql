-- DAG-run series with a value at 2026-03-31 06:00 UTC, per state.
SELECT CASE WHEN regexp_matches(labels, '[{,]state="') THEN regexp_extract(labels, '[{,]state="([^"]*)"', 1) END AS state, count(*) AS series_count
FROM ({{instant_values}})
WHERE name = 'airflow_dagrun' AND CASE WHEN regexp_matches(labels, '[{,]state="') THEN regexp_extract(labels, '[{,]state="([^"]*)"', 1) END IN ('running', 'failed', 'success')
GROUP BY 1
