SELECT * FROM clean_sales_lines
