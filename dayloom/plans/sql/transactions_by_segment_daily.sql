-- Daily transactions, amounts and distinct customers per customer segment and tier.
SELECT CAST(t.transaction_date AT TIME ZONE 'UTC' AS DATE) AS day, e.customer_segment, e.tier_name,
       count(*) AS transactions, sum(t.amount) AS amount_total, count(DISTINCT t.customer_id) AS customers
FROM customer_transactions t LEFT JOIN ({{enrich_customers}}) e ON e.id = t.customer_id
WHERE t.transaction_date IS NOT NULL
GROUP BY ALL
