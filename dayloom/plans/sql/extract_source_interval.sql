-- Source rows changed in (2026-03-14 00:00, 2026-03-15 00:00] UTC, all columns.
SELECT * FROM raw_customers
WHERE updated_at > TIMESTAMPTZ '2026-03-14 00:00:00+00' AND updated_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
