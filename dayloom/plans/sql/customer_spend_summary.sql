-- Per customer: transactions, total, refunds, first and last transaction time.
SELECT customer_id, count(*) AS transactions, sum(amount) AS total_amount,
       coalesce(sum(amount) FILTER (WHERE amount < 0), 0.0) AS refund_amount,
       min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction
FROM customer_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
