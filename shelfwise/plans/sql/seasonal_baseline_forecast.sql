SELECT product_id, business_date, demand AS actual,
       CASE WHEN matches > 0 THEN seasonal ELSE mean_28 END AS predicted, matches,
       CASE WHEN matches > 0 THEN 'naive_seasonal'
            WHEN mean_28 IS NOT NULL THEN 'moving_average_28d' END AS method
FROM (SELECT product_id, business_date, demand,
             coalesce(avg(demand) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) AS mean_28,
             avg(demand) OVER (w RANGE BETWEEN 372 PRECEDING AND 358 PRECEDING) AS seasonal,
             count(demand) OVER (w RANGE BETWEEN 372 PRECEDING AND 358 PRECEDING) AS matches
      FROM (SELECT product_id, business_date, date_diff('day', DATE '1970-01-01', business_date) AS dn,
                   CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE) AS demand
            FROM daily_sales_sku GROUP BY ALL)
      WINDOW w AS (PARTITION BY product_id ORDER BY dn))
