-- The five heaviest values of each join and grouping key, ties by lower value.
WITH counts AS (
  SELECT 'sale_items.product_id' AS column_name, product_id AS value, count(*) AS row_count FROM sale_items WHERE product_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'sale_items.sale_id', sale_id, count(*) FROM sale_items WHERE sale_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'sale_headers.salesman_id', salesman_id, count(*) FROM sale_headers WHERE salesman_id IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'sale_headers.city_id', city_id, count(*) FROM sale_headers WHERE city_id IS NOT NULL GROUP BY 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, value) AS INTEGER) AS rank,
         CAST(row_count AS DOUBLE) / sum(row_count) OVER (PARTITION BY column_name) AS share
  FROM counts
)
SELECT column_name, rank, value, row_count, share FROM ranked WHERE rank <= 5
