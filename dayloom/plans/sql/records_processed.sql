-- Resampled processed-record totals of the Spark jobs.
SELECT labels, t, value FROM ({{sample_series}}) WHERE name = 'spark_metrics_records_processed_total'
