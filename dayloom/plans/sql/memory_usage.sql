-- Memory used percent per node and 15 s step, pairing total and available by label set.
WITH g AS (
  SELECT * FROM ({{sample_series}})
  WHERE name IN ('node_memory_MemTotal_bytes', 'node_memory_MemAvailable_bytes')
)
SELECT t1.labels, t1.t,
       CASE WHEN t1.value = 0 THEN NULL ELSE (t1.value - a.value) / t1.value * 100 END AS memory_used_percent
FROM g t1 JOIN g a ON t1.labels = a.labels AND t1.t = a.t
WHERE t1.name = 'node_memory_MemTotal_bytes' AND a.name = 'node_memory_MemAvailable_bytes'
