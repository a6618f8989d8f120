-- Rows whose values are too long or too large for the warehouse types.
WITH rules AS (
  SELECT 'city_file' AS table_name, 'state' AS column_name, count(*) FILTER (WHERE length(state) > 2) AS violating_rows FROM city_file
  UNION ALL SELECT 'city_file', 'name', count(*) FILTER (WHERE length(name) > 255) FROM city_file
  UNION ALL SELECT 'product_file', 'name', count(*) FILTER (WHERE length(name) > 255) FROM product_file
  UNION ALL SELECT 'product_file', 'category', count(*) FILTER (WHERE length(category) > 255) FROM product_file
  UNION ALL SELECT 'product_file', 'base_price', count(*) FILTER (
      WHERE regexp_full_match(regexp_replace(base_price, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
        AND TRY_CAST(regexp_replace(base_price, '^\s+|\s+$', '', 'g') AS DECIMAL(10,2)) IS NULL) FROM product_file
  UNION ALL SELECT 'sale_items', 'line_total', count(*) FILTER (
      WHERE abs(CAST(quantity AS DECIMAL(10,0)) * unit_price) > 99999999.99) FROM sale_items
)
SELECT * FROM rules WHERE violating_rows > 0
