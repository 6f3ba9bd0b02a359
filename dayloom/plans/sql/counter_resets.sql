-- Samples and resets per counter series.
WITH s AS (
  SELECT name, labels, value, lag(value) OVER (PARTITION BY name, labels ORDER BY ts) AS prev
  FROM metric_samples WHERE name LIKE '%\_total' ESCAPE '\' AND NOT isnan(value)
)
SELECT name, labels, count(*) AS samples, count(*) FILTER (WHERE value < prev) AS resets
FROM s GROUP BY name, labels
