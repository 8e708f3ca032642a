WITH d AS (SELECT product_id, business_date, CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE) AS demand
           FROM daily_sales_sku GROUP BY ALL),
f AS (SELECT product_id, business_date,
             CASE WHEN count(demand) OVER (w RANGE BETWEEN 372 PRECEDING AND 358 PRECEDING) > 0
                  THEN avg(demand) OVER (w RANGE BETWEEN 372 PRECEDING AND 358 PRECEDING)
                  ELSE coalesce(avg(demand) OVER (w2 ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) END AS p
      FROM (SELECT *, date_diff('day', DATE '1970-01-01', business_date) AS dn FROM d)
      WINDOW w AS (PARTITION BY product_id ORDER BY dn), w2 AS (PARTITION BY product_id ORDER BY business_date))
SELECT count(*) AS rows_total, count(*) FILTER (WHERE p < 0) AS negative_predictions,
       count(*) FILTER (WHERE product_id IS NULL) AS null_product, count(*) FILTER (WHERE business_date IS NULL) AS null_date,
       0 AS null_method, count(DISTINCT product_id) AS products, count(DISTINCT product_id) >= 100 AS enough_products
FROM f
