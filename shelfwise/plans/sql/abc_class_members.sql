WITH m AS (SELECT * FROM latest_abc WHERE abc = 'A'),
names AS (SELECT product_id, max(product_name) AS product_name FROM (
            SELECT product_id, product_name FROM daily_sales_sku UNION ALL SELECT product_id, product_name FROM dim_product) GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, m.product_id) AS INTEGER) AS rank, m.product_id, n.product_name, revenue,
         round(revenue / CAST(sum(CAST(revenue AS DECIMAL(18,2))) OVER () AS DOUBLE) * 100, 2) AS class_share_pct
  FROM m LEFT JOIN names n ON m.product_id = n.product_id)
WHERE rank <= 20
