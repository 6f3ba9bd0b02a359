-- Every series resampled every 15 s over 2026-03-31 00:00-06:00 UTC with a 5-minute lookback.
WITH steps AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-31 00:00:00+00', TIMESTAMPTZ '2026-03-31 06:00:00+00',
                                INTERVAL 15 SECOND)) AS t
),
j AS (
  SELECT s.name, s.labels, st.t, s.ts, s.value
  FROM metric_samples s JOIN steps st ON s.ts > st.t - INTERVAL 5 MINUTE AND s.ts <= st.t
),
l AS (SELECT name, labels, t, arg_max(value, ts) AS value FROM j GROUP BY name, labels, t)
SELECT name, labels, t, value FROM l WHERE NOT isnan(value)
