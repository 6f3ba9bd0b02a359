-- Transactions of customer ids unknown to the cleaned customers.
SELECT customer_id, count(*) AS transactions, sum(amount) AS amount_total,
       min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction
FROM customer_transactions
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT id FROM ({{clean_customers}}))
GROUP BY customer_id
