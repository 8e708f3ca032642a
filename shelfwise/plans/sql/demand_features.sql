SELECT d.product_id, d.business_date, d.demand,
       coalesce(lag(demand, 7) OVER w, 0) AS lag_7, coalesce(lag(demand, 14) OVER w, 0) AS lag_14,
       coalesce(lag(demand, 28) OVER w, 0) AS lag_28,
       coalesce(avg(demand) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS mean_7,
       coalesce(avg(demand) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), 0) AS mean_14,
       coalesce(avg(demand) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) AS mean_28,
       CAST(isodow(d.business_date) AS INTEGER) AS dow, CAST(month(d.business_date) AS INTEGER) AS month,
       false AS holiday, coalesce(s.stock, 0) AS stock,
       CAST(date_diff('day', ls.last_sale, {AS_OF}) AS INTEGER) AS days_without_sale, coalesce(a.abc, 'C') AS abc
FROM (SELECT product_id, business_date, CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE) AS demand
      FROM daily_sales_sku GROUP BY ALL) d
LEFT JOIN current_stock_flow s ON d.product_id = s.product_id
LEFT JOIN last_sale_date ls ON d.product_id = ls.product_id
LEFT JOIN latest_abc a ON d.product_id = a.product_id
WINDOW w AS (PARTITION BY d.product_id ORDER BY d.business_date)
