WITH d AS (SELECT product_id, business_date, CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE) AS demand FROM daily_sales_sku GROUP BY ALL),
f AS (SELECT product_id, business_date, demand AS actual,
             CASE WHEN count(demand) OVER (w RANGE BETWEEN 372 PRECEDING AND 358 PRECEDING) > 0
                  THEN avg(demand) OVER (w RANGE BETWEEN 372 PRECEDING AND 358 PRECEDING)
                  ELSE coalesce(avg(demand) OVER (w2 ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) END AS predicted,
             CASE WHEN count(demand) OVER (w RANGE BETWEEN 372 PRECEDING AND 358 PRECEDING) > 0 THEN 'naive_seasonal'
                  ELSE 'moving_average_28d' END AS method
      FROM (SELECT *, date_diff('day', DATE '1970-01-01', business_date) AS dn FROM d)
      WINDOW w AS (PARTITION BY product_id ORDER BY dn), w2 AS (PARTITION BY product_id ORDER BY business_date)),
pid AS (SELECT product_id FROM f GROUP BY 1 ORDER BY count(*) DESC, product_id LIMIT 1),
e AS (SELECT CASE WHEN count(*) >= 5 THEN round(CASE WHEN sum(actual) <> 0 THEN sum(abs(actual - predicted)) / sum(actual) * 100 END, 2) END AS wape
      FROM f WHERE product_id = (SELECT product_id FROM pid))
SELECT business_date, actual, predicted, method, (SELECT wape FROM e) AS wape FROM f WHERE product_id = (SELECT product_id FROM pid)
