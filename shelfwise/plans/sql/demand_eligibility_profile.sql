WITH d AS (SELECT product_id, business_date, CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE) AS demand
           FROM daily_sales_sku GROUP BY ALL),
g AS (SELECT product_id, CAST(date_diff('day', min(business_date), max(business_date)) + 1 AS INTEGER) AS history_days,
             count(*) FILTER (WHERE demand > 0) AS sale_days, round(avg(demand) FILTER (WHERE demand > 0), 4) AS mean_positive
      FROM d GROUP BY 1)
SELECT product_id, history_days, sale_days, round((history_days - sale_days) / history_days * 100, 2) AS zero_pct,
       mean_positive, history_days >= 90 AND sale_days >= 30 AS eligible,
       CASE WHEN history_days >= 90 AND sale_days >= 30 THEN NULL WHEN history_days < 90 THEN 'short_history'
            ELSE 'few_sales' END AS reason
FROM g
