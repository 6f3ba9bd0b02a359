-- Resampled duration series of the clean and enrich tasks.
SELECT labels, t, value FROM ({{sample_series}})
WHERE name = 'airflow_task_duration' AND CASE WHEN regexp_matches(labels, '[{,]task_id="') THEN regexp_extract(labels, '[{,]task_id="([^"]*)"', 1) END IN ('clean_raw_data', 'enrich_clean_data')
