-- Rows, NULLs and distinct non-NULL values of every raw customer column.
SELECT 'id' AS column_name, count(*) AS row_count, count(*) - count(id) AS null_count, count(DISTINCT id) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'name' AS column_name, count(*) AS row_count, count(*) - count(name) AS null_count, count(DISTINCT name) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'email' AS column_name, count(*) AS row_count, count(*) - count(email) AS null_count, count(DISTINCT email) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'phone' AS column_name, count(*) AS row_count, count(*) - count(phone) AS null_count, count(DISTINCT phone) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, count(DISTINCT created_at) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'updated_at' AS column_name, count(*) AS row_count, count(*) - count(updated_at) AS null_count, count(DISTINCT updated_at) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, count(DISTINCT status) AS distinct_count FROM raw_customers
UNION ALL
SELECT 'value' AS column_name, count(*) AS row_count, count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count FROM raw_customers
