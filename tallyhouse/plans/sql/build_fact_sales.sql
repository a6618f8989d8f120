-- Lines joined to headers as they are, with the exact line total.
SELECT i.id, i.sale_id, h.salesman_id, h.city_id, i.product_id, i.quantity, i.unit_price,
       CAST(i.quantity AS DECIMAL(10,0)) * i.unit_price AS line_total, h.date
FROM sale_items i JOIN sale_headers h ON i.sale_id = h.id
