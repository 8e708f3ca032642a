SELECT table_name, row_count, distinct_keys,
       CASE WHEN row_count = distinct_keys AND row_count > 0 THEN 'PASS' ELSE 'FAIL' END AS verdict FROM (
  SELECT 'clean_sales_headers' AS table_name, count(*) AS row_count, count(DISTINCT (doc_id, doc_class)) AS distinct_keys FROM clean_sales_headers
  UNION ALL SELECT 'clean_sales_lines', count(*), count(DISTINCT (doc_id, doc_class, product_id, item)) FROM clean_sales_lines
  UNION ALL SELECT 'clean_purchase_docs', count(*), count(DISTINCT (doc_id, doc_class)) FROM clean_purchase_docs
  UNION ALL SELECT 'clean_purchase_lines', count(*), count(DISTINCT (doc_id, doc_class, product_id, item)) FROM clean_purchase_lines
  UNION ALL SELECT 'clean_stock_moves', count(*), count(DISTINCT move_id) FROM clean_stock_moves
  UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id) FROM dim_product)
