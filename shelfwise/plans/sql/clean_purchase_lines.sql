SELECT * FROM clean_purchase_lines
