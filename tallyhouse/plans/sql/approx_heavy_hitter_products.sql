-- Products on at least one percent of the sale lines with a product (exact shares).
WITH c AS (SELECT product_id, count(*) AS n FROM sale_items WHERE product_id IS NOT NULL GROUP BY product_id),
t AS (SELECT sum(n) AS total FROM c)
SELECT product_id, CAST(n AS DOUBLE) / total AS share_estimate FROM c, t WHERE n >= 0.01 * total
