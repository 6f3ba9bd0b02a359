-- Customers after replaying the daily load for every day from 2026-01-02 to 2026-04-01:
-- per id, the last kept day's winner with the first kept day's created_at.
WITH r AS (
  SELECT *, CAST((updated_at - INTERVAL 1 MICROSECOND) AT TIME ZONE 'UTC' AS DATE) + 1 AS run_date
  FROM raw_customers
  WHERE id IS NOT NULL AND updated_at IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id, run_date
    ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, value DESC NULLS LAST,
             email DESC NULLS LAST, phone DESC NULLS LAST, name DESC NULLS LAST,
             status DESC NULLS LAST) AS rn
  FROM r
  WHERE run_date BETWEEN DATE '2026-01-02' AND DATE '2026-04-01'
),
c AS (
  SELECT id, run_date, name,
    CASE WHEN regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?$') THEN email END AS email,
    regexp_replace(phone, '[^0-9]', '', 'g') AS phone, created_at, updated_at,
    CASE WHEN status IN ('active', 'inactive', 'pending') THEN status ELSE 'unknown' END AS status, value
  FROM ranked WHERE rn = 1
),
e AS (
  SELECT c.*, t.tier_name, c.value * (1 - t.discount) AS discounted_value,
    CASE WHEN c.value > 1000 THEN 'high_value' WHEN c.value > 500 THEN 'medium_value' ELSE 'low_value' END
      AS customer_segment,
    c.name || ' (ID: ' || CAST(c.id AS VARCHAR) || ')' AS full_name
  FROM c LEFT JOIN (VALUES (1, 'premium', 0.2::DOUBLE), (2, 'standard', 0.1::DOUBLE), (3, 'basic', 0.0::DOUBLE))
    t(tier_id, tier_name, discount) ON CAST(c.id % 3 + 1 AS INTEGER) = t.tier_id
),
kept AS (
  SELECT * FROM e
  WHERE coalesce(length(full_name) <= 255, true) AND coalesce(length(email) <= 255, true)
    AND coalesce(length(phone) <= 50, true) AND coalesce(length(status) <= 50, true)
    AND coalesce(length(tier_name) <= 50, true) AND coalesce(length(customer_segment) <= 50, true)
    AND (value IS NULL OR coalesce(isfinite(value)
         AND abs(round(TRY_CAST(value AS DECIMAL(18,6)), 2)) < 100000000, false))
    AND (discounted_value IS NULL OR coalesce(isfinite(discounted_value)
         AND abs(round(TRY_CAST(discounted_value AS DECIMAL(18,6)), 2)) < 100000000, false))
),
last_day AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_date DESC) AS rk,
         first_value(created_at) OVER (PARTITION BY id ORDER BY run_date) AS first_created
  FROM kept
)
SELECT id AS customer_id, full_name, email, phone, status, tier_name, customer_segment,
       CAST(round(TRY_CAST(value AS DECIMAL(18,6)), 2) AS DECIMAL(10,2)) AS original_value,
       CAST(round(TRY_CAST(discounted_value AS DECIMAL(18,6)), 2) AS DECIMAL(10,2)) AS discounted_value,
       first_created AS created_at, updated_at,
       CAST(run_date AS TIMESTAMP) + INTERVAL 2 HOUR AS load_date
FROM last_day WHERE rk = 1
