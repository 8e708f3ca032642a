WITH d AS (
  SELECT * FROM (
    SELECT coalesce(s.product_id, k.product_id) AS product_id, s.last_sale, coalesce(k.stock, 0.0) AS stock,
           greatest(0, date_diff('day', s.last_sale, {AS_OF})) AS dws
    FROM (SELECT product_id, warehouse_id, max(business_date) AS last_sale FROM valid_lines GROUP BY ALL) s
    FULL OUTER JOIN current_stock_latest k ON s.product_id = k.product_id AND s.warehouse_id IS NOT DISTINCT FROM k.warehouse_id)
  WHERE last_sale IS NOT NULL AND dws > 90),
p AS (SELECT product_id, sum(stock) AS stock, max(last_sale) AS last_sale FROM d GROUP BY 1),
lb AS (SELECT product_id, max(business_date) AS last_purchase FROM valid_purchase_lines GROUP BY 1)
SELECT * FROM (
  SELECT p.product_id, p.stock, p.last_sale, CAST(greatest(0, date_diff('day', p.last_sale, {AS_OF})) AS INTEGER) AS days_without_sale,
         lb.last_purchase, count(*) OVER () AS total,
         row_number() OVER (ORDER BY greatest(0, date_diff('day', p.last_sale, {AS_OF})) DESC, p.product_id) AS pos
  FROM p LEFT JOIN lb ON p.product_id = lb.product_id)
WHERE pos <= 50
