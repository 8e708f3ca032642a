SELECT * FROM (
  SELECT category_id, business_date, revenue,
         round(avg(revenue) OVER (PARTITION BY category_id ORDER BY business_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 2) AS level
  FROM (SELECT p.category_id, l.business_date,
               CAST(round(sum(CAST(l.unit_price * l.qty - coalesce(l.discount_amt, 0) AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue
        FROM valid_lines l JOIN dim_product p ON l.product_id = p.product_id GROUP BY ALL))
WHERE business_date BETWEEN {AS_OF} - 90 AND {AS_OF}
