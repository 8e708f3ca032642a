SELECT warehouse_id, CAST(round(u, 2) AS DOUBLE) AS units, skus, CAST(round(v, 2) AS DOUBLE) AS value,
       coalesce(CASE WHEN sum(v) OVER () <> 0 THEN round(CAST(v AS DOUBLE) / CAST(sum(v) OVER () AS DOUBLE) * 100, 2) END, 0.0) AS share_pct
FROM (SELECT s.warehouse_id, sum(CAST(greatest(coalesce(s.stock, 0.0), 0.0) AS DECIMAL(18,4))) AS u,
             count(DISTINCT CASE WHEN s.stock > 0 THEN s.product_id END) AS skus,
             sum(CAST(greatest(coalesce(s.stock, 0.0), 0.0) * coalesce(c.last_cost, 0.0) AS DECIMAL(18,4))) AS v
      FROM current_stock_latest s LEFT JOIN last_purchase_cost c ON s.product_id = c.product_id
      GROUP BY 1)
