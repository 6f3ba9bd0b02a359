-- Loaded transactions with ids in time order, cents, and their daily or default partition.
SELECT row_number() OVER (ORDER BY transaction_date, customer_id NULLS FIRST,
         CAST(round(TRY_CAST(amount AS DECIMAL(18,6)), 2) AS DECIMAL(10,2)) NULLS FIRST, category NULLS FIRST)
         AS transaction_id, customer_id,
       CAST(round(TRY_CAST(amount AS DECIMAL(18,6)), 2) AS DECIMAL(10,2)) AS amount,
       transaction_date, category,
       CASE WHEN CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-04-07'
            THEN strftime(transaction_date AT TIME ZONE 'UTC', '%Y-%m-%d') ELSE 'default' END AS partition
FROM ({{loadable_transactions}})
