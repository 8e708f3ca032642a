WITH win AS (SELECT product_id, CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE) AS u FROM valid_lines
             WHERE business_date BETWEEN {AS_OF} - 180 AND {AS_OF} GROUP BY 1),
allsold AS (SELECT product_id, sum(CAST(qty AS DECIMAL(18,4))) AS s FROM valid_lines GROUP BY 1),
m AS (SELECT p.product_id, coalesce(f.stock, 0) AS stock, coalesce(w.u, 0) AS u,
             date_diff('day', ls.last_sale, {AS_OF}) AS dss,
             p.product_id NOT IN (SELECT product_id FROM valid_purchase_lines) AND coalesce(a.s, 0) > 0 AS is_service
      FROM dim_product p LEFT JOIN current_stock_flow f ON p.product_id = f.product_id
      LEFT JOIN win w ON p.product_id = w.product_id LEFT JOIN allsold a ON p.product_id = a.product_id
      LEFT JOIN last_sale_date ls ON p.product_id = ls.product_id),
s AS (SELECT product_id, is_service,
             CASE WHEN is_service THEN 'servicio' WHEN stock <= 0 AND u > 0 THEN 'agotado' WHEN stock <= 0 THEN 'sin_stock'
                  WHEN u > 0 AND stock / (u / 180) <= 21 THEN 'quiebre' WHEN dss IS NULL OR dss > 90 THEN 'dormido'
                  WHEN u > 0 AND stock / (u / 180) > 180 THEN 'sobrestock' WHEN u > 0 THEN 'saludable'
                  ELSE 'sin_movimiento' END AS state FROM m)
SELECT product_id, is_service, state,
       CASE state WHEN 'servicio' THEN 'n/a' WHEN 'agotado' THEN 'reabastecer' WHEN 'quiebre' THEN 'reabastecer'
                  WHEN 'sobrestock' THEN 'liquidar' WHEN 'dormido' THEN 'liquidar' WHEN 'saludable' THEN 'ok'
                  ELSE 'revisar' END AS action
FROM s
