SELECT product_id, CAST(coalesce(u, 0) AS DOUBLE) AS units_90, CAST(v AS DOUBLE) AS velocity,
       CAST(coalesce(st, 0) AS DOUBLE) AS stock,
       CAST(CASE WHEN v > 0 THEN round(coalesce(st, 0) / v, 1) WHEN coalesce(st, 0) > 0 THEN 999.9 ELSE 0 END AS DOUBLE) AS days_cover
FROM (SELECT coalesce(a.product_id, b.product_id) AS product_id, a.u, b.st, round(coalesce(a.u, 0) / 90, 4) AS v
      FROM (SELECT product_id, sum(CAST(qty AS DECIMAL(18,4))) AS u FROM daily_sales_sku
            WHERE business_date BETWEEN {AS_OF} - 90 AND {AS_OF} GROUP BY 1) a
      FULL OUTER JOIN (SELECT product_id, sum(CAST(stock AS DECIMAL(18,4))) AS st FROM current_stock_latest GROUP BY 1) b
        ON a.product_id = b.product_id)
