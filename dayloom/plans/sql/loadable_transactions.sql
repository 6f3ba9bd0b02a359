-- Transactions that can be loaded: a time, an amount fitting decimal(10,2), a short category.
SELECT * FROM customer_transactions
WHERE transaction_date IS NOT NULL
  AND (amount IS NULL OR coalesce(isfinite(amount)
       AND abs(round(TRY_CAST(amount AS DECIMAL(18,6)), 2)) < 100000000, false))
  AND (category IS NULL OR length(category) <= 100)
