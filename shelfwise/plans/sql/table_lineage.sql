WITH RECURSIVE built(target, sources) AS (VALUES
    ('clean_sales_headers', ['invoice_headers']), ('clean_sales_lines', ['invoice_lines', 'clean_sales_headers']),
    ('clean_purchase_docs', ['purchase_docs']), ('clean_purchase_lines', ['purchase_lines', 'clean_purchase_docs']),
    ('clean_stock_moves', ['stock_moves']), ('dim_product', ['products']), ('dim_warehouse', ['warehouses']), ('dim_party', ['parties']),
    ('daily_sales_sku', ['clean_sales_lines', 'dim_product', 'dim_warehouse']), ('current_stock_latest', ['clean_stock_moves']),
    ('current_stock_flow', ['dim_product', 'clean_purchase_lines', 'clean_sales_lines']), ('abc_monthly', ['clean_sales_lines']),
    ('customer_cohorts', ['clean_sales_headers']), ('dormant_products', ['clean_sales_lines', 'clean_stock_moves', 'current_stock_latest']),
    ('coverage_days', ['daily_sales_sku', 'current_stock_latest']), ('abc_xyz', ['daily_sales_sku', 'abc_monthly']),
    ('demand_features', ['daily_sales_sku', 'current_stock_flow', 'abc_xyz']), ('seasonal_baseline_forecast', ['demand_features']),
    ('category_forecast', ['clean_sales_lines', 'dim_product']), ('stockout_rule_alerts', ['clean_sales_lines', 'current_stock_flow'])),
edges AS (SELECT unnest(sources) AS source, target FROM built),
walks AS (SELECT source, target, 1 AS distance FROM edges
          UNION SELECT w.source, e.target, w.distance + 1 FROM walks w JOIN edges e ON e.source = w.target WHERE w.distance < 25),
bad AS (SELECT table_name, count(DISTINCT run_id) AS bad_runs, max(captured_at) AS last_bad FROM pipeline_table_stats WHERE status <> 'ok' GROUP BY 1)
SELECT source AS source_table, target AS affected_table, min(distance) AS distance, coalesce(any_value(bad_runs), 0) AS bad_runs, any_value(last_bad) AS last_bad
FROM walks LEFT JOIN bad ON table_name = source WHERE source <> target GROUP BY 1, 2
