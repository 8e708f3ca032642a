SELECT * FROM last_purchase_cost
