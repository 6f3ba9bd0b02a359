-- Runs of 15-second steps at which an application processed fewer than 900000 records in an hour.
WITH steps AS (
  SELECT k, TIMESTAMPTZ '2026-03-31 01:00:00+00' + k * INTERVAL 15 SECOND AS t
  FROM range(0, 1201) r(k)
), samples AS (
  SELECT labels, ts, value, lag(ts) OVER w AS prev_ts, lag(value) OVER w AS prev
  FROM metric_samples
  WHERE name = 'spark_metrics_records_processed_total' AND NOT isnan(value)
  WINDOW w AS (PARTITION BY labels ORDER BY ts)
), series AS (
  SELECT labels, k,
         sum(CASE WHEN prev_ts > t - INTERVAL 1 HOUR
                  THEN CASE WHEN value < prev THEN value ELSE value - prev END END) AS increase
  FROM samples JOIN steps ON ts > t - INTERVAL 1 HOUR AND ts <= t
  GROUP BY labels, k HAVING count(*) >= 2
), apps AS (
  SELECT nullif(regexp_extract(labels, '[{,]app="([^"]*)"', 1), '') AS app, k, sum(increase) AS increase
  FROM series GROUP BY 1, 2
), firing AS (
  SELECT *, k - row_number() OVER (PARTITION BY app ORDER BY k) AS run FROM apps WHERE increase < 900000
), runs AS (
  SELECT app, min(k) AS first, max(k) + 1 AS next, min(increase) AS lowest FROM firing GROUP BY app, run
)
SELECT 'RecordsProcessedDrop' AS alertname, app, s.t AS fired_at, e.t AS resolved_at, lowest AS lowest_increase
FROM runs JOIN steps s ON s.k = first LEFT JOIN steps e ON e.k = next
