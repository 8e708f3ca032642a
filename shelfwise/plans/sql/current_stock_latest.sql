SELECT * FROM current_stock_latest
