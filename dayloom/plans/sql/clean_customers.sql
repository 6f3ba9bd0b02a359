-- One row per non-NULL id: the latest version, then cleaned email, phone and status.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, value DESC NULLS LAST,
             email DESC NULLS LAST, phone DESC NULLS LAST, name DESC NULLS LAST,
             status DESC NULLS LAST) AS rn
  FROM raw_customers
  WHERE id IS NOT NULL
)
SELECT
  CAST(id AS BIGINT) AS id,
  name,
  CASE WHEN regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?$')
       THEN email END AS email,
  regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
  created_at,
  updated_at,
  CASE WHEN status IN ('active', 'inactive', 'pending') THEN status ELSE 'unknown' END AS status,
  value
FROM ranked
WHERE rn = 1
