-- Every state of each customer: cleaned versions in updated_at order without unchanged ones.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id, updated_at
    ORDER BY created_at DESC NULLS LAST, value DESC NULLS LAST, email DESC NULLS LAST,
             phone DESC NULLS LAST, name DESC NULLS LAST, status DESC NULLS LAST) AS rn
  FROM raw_customers
  WHERE id IS NOT NULL AND updated_at IS NOT NULL
), cleaned AS (
  SELECT CAST(id AS BIGINT) AS id, updated_at, name,
         CASE WHEN regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?$')
              THEN email END AS email,
         regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
         CASE WHEN status IN ('active', 'inactive', 'pending') THEN status ELSE 'unknown' END AS status,
         value
  FROM ranked WHERE rn = 1
), compared AS (
  SELECT *, row_number() OVER w AS version, lag(name) OVER w AS old_name, lag(email) OVER w AS old_email,
         lag(phone) OVER w AS old_phone, lag(status) OVER w AS old_status, lag(value) OVER w AS old_value
  FROM cleaned WINDOW w AS (PARTITION BY id ORDER BY updated_at)
), states AS (
  SELECT * FROM compared
  WHERE version = 1 OR name IS DISTINCT FROM old_name OR email IS DISTINCT FROM old_email
     OR phone IS DISTINCT FROM old_phone OR status IS DISTINCT FROM old_status
     OR value IS DISTINCT FROM old_value
)
SELECT id, name, email, phone, status, value,
       CASE id % 3 WHEN 0 THEN 'premium' WHEN 1 THEN 'standard' WHEN 2 THEN 'basic' END AS tier_name,
       CASE WHEN value > 1000 THEN 'high_value' WHEN value > 500 THEN 'medium_value' ELSE 'low_value' END
         AS customer_segment,
       updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
FROM states
