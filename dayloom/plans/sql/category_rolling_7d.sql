-- Daily amount per category and its sum over the last 7 calendar days.
WITH d AS (
  SELECT category, CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(sum(amount), 0.0) AS day_amount
  FROM customer_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
)
SELECT category, day, day_amount,
       sum(day_amount) OVER (PARTITION BY category ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
         AS rolling_7d_amount
FROM d
