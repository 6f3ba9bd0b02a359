-- Every transaction with the state its customer had at that moment.
WITH history AS ({{customer_history}})
SELECT t.customer_id, t.amount, t.transaction_date, t.category, h.status, h.customer_segment, h.tier_name, h.valid_from
FROM customer_transactions t LEFT JOIN history h
  ON h.id = t.customer_id AND h.valid_from <= t.transaction_date
 AND (h.valid_to IS NULL OR t.transaction_date < h.valid_to)
