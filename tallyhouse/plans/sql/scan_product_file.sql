-- Product cells as typed rows: trimmed whole-number id, plain decimal price rounded to DECIMAL(10,2).
SELECT
  CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id,
  name,
  category,
  CASE WHEN regexp_full_match(regexp_replace(base_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
       THEN TRY_CAST(regexp_replace(base_price, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) END AS base_price
FROM product_file
