-- Each series' latest sample in (2026-03-31 05:55, 06:00] UTC, unless it is a stale NaN.
WITH l AS (
  SELECT name, labels, arg_max(value, ts) AS value FROM metric_samples
  WHERE ts > TIMESTAMPTZ '2026-03-31 05:55:00+00' AND ts <= TIMESTAMPTZ '2026-03-31 06:00:00+00'
  GROUP BY name, labels
)
SELECT * FROM l WHERE NOT isnan(value)
