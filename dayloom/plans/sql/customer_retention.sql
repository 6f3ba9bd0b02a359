-- Customers by the week they started in, and how many are active in each later week.
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week
  FROM customer_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
), started AS (
  SELECT customer_id, min(week) AS cohort_week FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_week, count(*) AS cohort_customers FROM started GROUP BY cohort_week
)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later, cohort_customers,
       count(*) AS active_customers, count(*) / cohort_customers AS retention
FROM active JOIN started USING (customer_id) JOIN sizes USING (cohort_week)
GROUP BY cohort_week, week, cohort_customers
