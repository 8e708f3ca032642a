WITH d AS (SELECT product_id, business_date, CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE) AS demand
           FROM daily_sales_sku GROUP BY ALL),
f AS (SELECT product_id, business_date, demand AS a,
             CASE WHEN count(demand) OVER (w RANGE BETWEEN 372 PRECEDING AND 358 PRECEDING) > 0
                  THEN avg(demand) OVER (w RANGE BETWEEN 372 PRECEDING AND 358 PRECEDING)
                  ELSE coalesce(avg(demand) OVER (w2 ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) END AS p,
             CASE WHEN count(demand) OVER (w RANGE BETWEEN 372 PRECEDING AND 358 PRECEDING) > 0 THEN 'naive_seasonal'
                  ELSE 'moving_average_28d' END AS method
      FROM (SELECT *, date_diff('day', DATE '1970-01-01', business_date) AS dn FROM d)
      WINDOW w AS (PARTITION BY product_id ORDER BY dn), w2 AS (PARTITION BY product_id ORDER BY business_date))
SELECT method AS group_value, count(*) AS n,
       round(avg(CASE WHEN a > 0 THEN abs(a - p) / a * 100 END), 2) AS mape,
       round(avg(CASE WHEN abs(a) + abs(p) > 0 THEN 2 * abs(a - p) / (abs(a) + abs(p)) * 100 END), 2) AS smape,
       round(CASE WHEN sum(a) <> 0 THEN sum(abs(a - p)) / sum(a) * 100 END, 2) AS wape
FROM f GROUP BY 1 HAVING count(*) >= 5
