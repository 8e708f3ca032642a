SELECT * FROM daily_sales_sku
