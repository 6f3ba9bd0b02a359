-- Source rows updated strictly after 2026-03-20 00:00 UTC.
SELECT * FROM raw_customers WHERE updated_at > TIMESTAMPTZ '2026-03-20 00:00:00+00'
