-- One row per product id whose rows are all valid and identical.
WITH parsed AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id,
    name, category,
    CASE WHEN regexp_full_match(regexp_replace(base_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_replace(base_price, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS base_price
  FROM product_file
), judged AS (
  SELECT *, (name IS NOT NULL AND category IS NOT NULL AND base_price IS NOT NULL
             AND length(name) <= 255 AND length(category) <= 255) AS valid
  FROM parsed WHERE id IS NOT NULL
)
SELECT id, any_value(name) AS name, any_value(category) AS category, any_value(base_price) AS base_price
FROM judged
GROUP BY id
HAVING bool_and(valid) AND count(DISTINCT (name, category, base_price)) = 1
