-- Resampled null-value counts of the data-quality checks.
SELECT labels, t, value FROM ({{sample_series}}) WHERE name = 'dq_checks_null_values'
