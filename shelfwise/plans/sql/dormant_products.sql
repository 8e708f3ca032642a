SELECT * FROM (
  SELECT coalesce(s.product_id, k.product_id) AS product_id, coalesce(s.warehouse_id, k.warehouse_id) AS warehouse_id,
         s.last_sale, CAST(greatest(0, date_diff('day', s.last_sale, {AS_OF})) AS INTEGER) AS days_without_sale,
         s.last_sale IS NULL AS never_sold, coalesce(k.stock, 0.0) AS stock,
         CASE WHEN coalesce(k.stock, 0.0) > 0 THEN 'con_stock' ELSE 'sin_stock' END AS dormant_class
  FROM (SELECT product_id, warehouse_id, max(business_date) AS last_sale FROM valid_lines GROUP BY ALL) s
  FULL OUTER JOIN current_stock_latest k
    ON s.product_id = k.product_id AND s.warehouse_id IS NOT DISTINCT FROM k.warehouse_id)
WHERE never_sold OR days_without_sale > 90
