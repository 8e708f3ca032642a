SELECT * FROM current_stock_flow
