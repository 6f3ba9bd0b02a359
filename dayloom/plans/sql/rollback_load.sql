-- The customers table after rolling back 2026-03-10 with a one-day lookback.
SELECT * FROM ({{restore_customers}})
