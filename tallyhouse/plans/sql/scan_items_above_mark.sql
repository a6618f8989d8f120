-- Sale lines above mark 0, every column unchanged.
SELECT id, sale_id, product_id, quantity, unit_price, committed_at FROM sale_items WHERE id > 0
