SELECT table_name, count(*) FILTER (d IS NULL) AS null_dates, count(*) FILTER (d > {AS_OF}) AS future_dates,
       CASE WHEN count(*) FILTER (d IS NULL OR d > {AS_OF}) = 0 THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM (SELECT 'clean_sales_headers' AS table_name, business_date AS d FROM clean_sales_headers
      UNION ALL SELECT 'clean_sales_lines' AS table_name, business_date AS d FROM clean_sales_lines
      UNION ALL SELECT 'clean_purchase_docs' AS table_name, business_date AS d FROM clean_purchase_docs
      UNION ALL SELECT 'clean_purchase_lines' AS table_name, business_date AS d FROM clean_purchase_lines
      UNION ALL SELECT 'clean_stock_moves' AS table_name, business_date AS d FROM clean_stock_moves
      UNION ALL SELECT 'daily_sales_sku' AS table_name, business_date AS d FROM daily_sales_sku
      UNION ALL SELECT 'abc_monthly' AS table_name, month AS d FROM abc_monthly)
GROUP BY table_name
