SELECT * FROM clean_sales_headers
