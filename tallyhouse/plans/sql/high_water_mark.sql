-- Largest line id committed before 2024-07-01T00:00:00Z, or 0.
SELECT greatest(coalesce(max(id), 0), 0) AS mark
FROM sale_items
WHERE committed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
