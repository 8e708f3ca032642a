WITH u AS (SELECT product_id, CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE) AS u FROM valid_lines
           WHERE business_date BETWEEN {AS_OF} - 90 AND {AS_OF} GROUP BY 1),
m AS (SELECT p.product_id, p.product_name, coalesce(p.price_inc_tax, 0.0) AS price, coalesce(f.stock, 0.0) AS stock,
             coalesce(u.u, 0.0) AS units, coalesce(u.u, 0.0) / 90 AS rate, ls.last_sale IS NULL AS never,
             coalesce(c.last_cost, 0.0) AS cost
      FROM dim_product p LEFT JOIN current_stock_flow f ON p.product_id = f.product_id LEFT JOIN u ON p.product_id = u.product_id
      LEFT JOIN last_sale_date ls ON p.product_id = ls.product_id LEFT JOIN last_purchase_cost c ON p.product_id = c.product_id),
a AS (SELECT *, CASE WHEN rate > 0 THEN greatest(0, ceil(round(rate * 21 - stock, 9))) ELSE 0 END AS suggested FROM m),
b AS (SELECT *, CASE WHEN stock <= 0 AND units > 0 THEN 'comprar_ya' WHEN stock > 0 AND suggested > 0 THEN 'comprar_pronto'
                     WHEN stock > 0 AND rate > 0 AND stock / rate > 180 THEN 'sobrestock'
                     WHEN stock > 0 AND units = 0 AND NOT never THEN 'liquidar' WHEN stock > 0 AND never THEN 'zombie_con_stock'
                     WHEN stock > 0 AND rate > 0 THEN 'ok' ELSE 'sin_accion' END AS a0 FROM a),
c AS (SELECT *, CASE WHEN coalesce(contains(upper(product_name), 'SERVICIO'), false) AND a0 IN ('comprar_ya', 'comprar_pronto')
                     THEN 'sin_accion' ELSE a0 END AS action FROM b)
SELECT product_id, stock, units AS units_90, CAST(suggested AS BIGINT) AS suggested, action, round(stock * cost, 0) AS capital,
       CASE WHEN action = 'comprar_ya' THEN round(rate * 30 * price, 0) ELSE 0.0 END AS lost_revenue
FROM c
