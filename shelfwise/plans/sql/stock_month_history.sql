WITH mv AS (SELECT product_id, warehouse_id, business_date AS d, sum(CAST(coalesce(qty, 0) AS DECIMAL(18,4))) AS q,
                   -sum(CASE WHEN doc_name = 'FACTURA DE VENTA' THEN CAST(coalesce(qty, 0) AS DECIMAL(18,4)) ELSE 0 END) AS sold
            FROM clean_stock_moves GROUP BY 1, 2, 3),
days AS (SELECT product_id, warehouse_id, CAST(unnest(generate_series(min(d), {AS_OF}, INTERVAL 1 DAY)) AS DATE) AS d FROM mv GROUP BY 1, 2),
s AS (SELECT y.product_id, y.warehouse_id, y.d, coalesce(mv.sold, 0) AS sold,
             round(sum(coalesce(mv.q, 0)) OVER w, 3) AS stock, round(sum(coalesce(mv.q, 0)) OVER w - coalesce(mv.q, 0), 3) AS before
      FROM days y LEFT JOIN mv ON mv.product_id = y.product_id AND mv.warehouse_id IS NOT DISTINCT FROM y.warehouse_id AND mv.d = y.d
      WINDOW w AS (PARTITION BY y.product_id, y.warehouse_id ORDER BY y.d)),
m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month, product_id, warehouse_id, CAST(count(*) AS INTEGER) AS days,
             CAST(arg_min(before, d) AS DOUBLE) AS opening, CAST(arg_max(stock, d) AS DOUBLE) AS closing,
             round(CAST(sum(stock) AS DOUBLE) / count(*), 4) AS avg_stock, CAST(count(*) FILTER (WHERE stock <= 0) AS INTEGER) AS days_out,
             CAST(round(sum(sold), 3) AS DOUBLE) AS units_sold FROM s GROUP BY 1, 2, 3)
SELECT *, CASE WHEN units_sold > 0 THEN days * avg_stock / units_sold END AS days_in_stock FROM m
