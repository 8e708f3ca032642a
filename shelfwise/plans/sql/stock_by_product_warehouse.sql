SELECT product_id, warehouse_id, CAST(round(sum(CAST(qty AS DECIMAL(18,4))), 3) AS DOUBLE) AS stock, count(*) AS moves
FROM clean_stock_moves GROUP BY ALL
