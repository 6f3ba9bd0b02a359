-- Non-NULL ids with several raw rows: versions, distinct rows and emails, updated_at range.
WITH r AS (SELECT * FROM raw_customers WHERE id IS NOT NULL),
g AS (
  SELECT id, count(*) AS row_count, count(DISTINCT email) AS distinct_emails,
         min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
  FROM r GROUP BY id HAVING count(*) > 1
),
d AS (SELECT id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM r) GROUP BY id)
SELECT g.id, g.row_count, d.distinct_rows, g.distinct_emails, g.first_updated_at, g.last_updated_at
FROM g JOIN d USING (id)
