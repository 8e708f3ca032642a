WITH st AS (SELECT product_id, sum(stock) AS stock FROM current_stock_latest GROUP BY 1),
dorm AS (SELECT DISTINCT product_id FROM (
  SELECT coalesce(s.product_id, k.product_id) AS product_id, s.last_sale, greatest(0, date_diff('day', s.last_sale, {AS_OF})) AS dws
  FROM (SELECT product_id, warehouse_id, max(business_date) AS last_sale FROM valid_lines GROUP BY ALL) s
  FULL OUTER JOIN current_stock_latest k ON s.product_id = k.product_id AND s.warehouse_id IS NOT DISTINCT FROM k.warehouse_id)
  WHERE last_sale IS NULL OR dws > 90),
d AS (SELECT st.product_id, p.product_name, st.stock, c.last_cost AS cost, round(greatest(st.stock, 0.0) * c.last_cost, 2) AS value,
             ls.last_sale, dorm.product_id IS NOT NULL AS dormant, coalesce(a.abc, 'C') AS abc
      FROM st LEFT JOIN dim_product p ON st.product_id = p.product_id LEFT JOIN last_purchase_cost c ON st.product_id = c.product_id
      LEFT JOIN last_sale_date ls ON st.product_id = ls.product_id LEFT JOIN dorm ON st.product_id = dorm.product_id
      LEFT JOIN latest_abc a ON st.product_id = a.product_id)
SELECT product_id, product_name, stock, cost, value, last_sale, dormant, abc, total FROM (
  SELECT *, count(*) OVER () AS total, row_number() OVER (ORDER BY value DESC NULLS LAST, product_id) AS pos FROM d)
WHERE pos <= 50
