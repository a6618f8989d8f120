-- Rows, distinct rows and repeats of each raw table.
SELECT 'sale_headers' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_headers)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_headers)) AS repeated_rows FROM sale_headers
UNION ALL
SELECT 'sale_items', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_items)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sale_items)) FROM sale_items
UNION ALL
SELECT 'product_file', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM product_file)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_file)) FROM product_file
UNION ALL
SELECT 'city_file', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM city_file)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city_file)) FROM city_file
UNION ALL
SELECT 'salesman_feed', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM salesman_feed)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM salesman_feed)) FROM salesman_feed
UNION ALL
SELECT 'report_runs', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM report_runs)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM report_runs)) FROM report_runs
