-- Warehouse customers without those loaded on 2026-03-10 (UTC); NULL load dates stay.
SELECT * FROM warehouse_customers
WHERE NOT coalesce(load_date >= TIMESTAMPTZ '2026-03-10 00:00:00+00'
                   AND load_date < TIMESTAMPTZ '2026-03-11 00:00:00+00', false)
