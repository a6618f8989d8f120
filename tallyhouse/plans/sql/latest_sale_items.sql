-- The current version of each line id, unless distinct rows tie at the latest time.
WITH d AS (SELECT DISTINCT * FROM sale_items),
ranked AS (
  SELECT *, max(committed_at) OVER (PARTITION BY id) AS latest,
         count(*) OVER (PARTITION BY id) AS version_count
  FROM d
), top AS (SELECT * FROM ranked WHERE committed_at = latest)
SELECT id, any_value(sale_id) AS sale_id, any_value(product_id) AS product_id,
       any_value(quantity) AS quantity, any_value(unit_price) AS unit_price,
       any_value(committed_at) AS committed_at, CAST(any_value(version_count) AS INTEGER) AS version_count
FROM top GROUP BY id HAVING count(*) = 1
