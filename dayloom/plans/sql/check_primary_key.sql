-- Ids that are NULL or occur in more than one raw row.
SELECT id, count(*) AS row_count
FROM raw_customers
GROUP BY id
HAVING id IS NULL OR count(*) > 1
