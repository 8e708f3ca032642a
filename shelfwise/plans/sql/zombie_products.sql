SELECT p.product_id, coalesce(f.stock, 0.0) AS stock,
       CASE WHEN p.unit_cost IS NOT NULL AND p.unit_cost <> 0 THEN p.unit_cost ELSE coalesce(c.last_cost, 0.0) END AS cost,
       round(greatest(coalesce(f.stock, 0.0), 0.0) * CASE WHEN p.unit_cost IS NOT NULL AND p.unit_cost <> 0 THEN p.unit_cost ELSE coalesce(c.last_cost, 0.0) END, 2) AS capital,
       CAST(date_diff('day', p.created_date, {AS_OF}) AS INTEGER) AS days_in_catalogue
FROM dim_product p
LEFT JOIN current_stock_flow f ON p.product_id = f.product_id
LEFT JOIN last_purchase_cost c ON p.product_id = c.product_id
WHERE p.product_id NOT IN (SELECT product_id FROM last_sale_date)
