-- Warehouse customers loaded on 2026-02-15 (UTC), as appended to the backup.
SELECT * FROM warehouse_customers
WHERE load_date >= TIMESTAMPTZ '2026-02-15 00:00:00+00' AND load_date < TIMESTAMPTZ '2026-02-16 00:00:00+00'
