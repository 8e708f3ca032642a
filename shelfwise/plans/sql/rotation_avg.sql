SELECT product_id, round(avg(CAST(rev AS DOUBLE)), 4) AS avg_daily_revenue, round(avg(CAST(q AS DOUBLE)), 4) AS avg_daily_qty,
       count(DISTINCT business_date) AS sale_days
FROM (SELECT product_id, business_date, sum(CAST(qty AS DECIMAL(18,4))) AS q, sum(CAST(revenue AS DECIMAL(18,4))) AS rev
      FROM daily_sales_sku WHERE business_date BETWEEN {AS_OF} - 90 AND {AS_OF} GROUP BY ALL)
GROUP BY 1
