WITH cat AS (SELECT product_id, coalesce(nullif(category_id, ''), 'SIN_CATEGORIA') AS c FROM dim_product),
l AS (SELECT v.*, coalesce(cat.c, 'SIN_CATEGORIA') AS c, CASE WHEN v.unit_cost IS NOT NULL AND v.unit_cost <> 0 THEN v.unit_cost ELSE coalesce(k.last_cost, 0.0) END AS cost
      FROM valid_lines v LEFT JOIN cat ON cat.product_id = v.product_id LEFT JOIN last_purchase_cost k ON k.product_id = v.product_id
      WHERE business_date BETWEEN {AS_OF} - 29 AND {AS_OF}),
sales AS (SELECT c, sum(CAST(qty AS DECIMAL(18,4))) AS u, sum(CAST(line_total AS DECIMAL(18,4))) AS r,
                 sum(round(CAST(line_total AS DECIMAL(18,4)) - CAST(cost * qty AS DECIMAL(18,4)), 2)) AS m FROM l GROUP BY c),
st AS (SELECT coalesce(cat.c, 'SIN_CATEGORIA') AS c, sum(CAST(greatest(stock, 0) AS DECIMAL(18,4))) AS s,
              sum(CAST(greatest(stock, 0) * coalesce(k.last_cost, 0) AS DECIMAL(18,4))) AS v
       FROM current_stock_flow f LEFT JOIN cat ON cat.product_id = f.product_id LEFT JOIN last_purchase_cost k ON k.product_id = f.product_id GROUP BY 1),
n AS (SELECT c, count(*) AS products FROM cat GROUP BY c)
SELECT x.c AS category_id, coalesce(products, 0) AS products, CAST(round(coalesce(u, 0), 3) AS DOUBLE) AS units,
       CAST(round(coalesce(r, 0), 2) AS DOUBLE) AS revenue,
       coalesce(round(CAST(r AS DOUBLE) * 100 / nullif(CAST((SELECT sum(r) FROM sales) AS DOUBLE), 0), 2), 0) AS share_pct,
       CAST(round(coalesce(m, 0), 2) AS DOUBLE) AS margin, CAST(round(coalesce(s, 0), 2) AS DOUBLE) AS stock_units,
       CAST(round(coalesce(v, 0), 2) AS DOUBLE) AS stock_value
FROM (SELECT c FROM n UNION SELECT c FROM sales) x LEFT JOIN n ON n.c = x.c LEFT JOIN sales ON sales.c = x.c LEFT JOIN st ON st.c = x.c
