SELECT * FROM clean_stock_moves
