SELECT category_id, business_date, actual, mean_7, mean_14, mean_28,
       coalesce(mean_7, mean_14, mean_28) AS predicted,
       CASE WHEN mean_7 IS NOT NULL THEN 'ma7' WHEN mean_14 IS NOT NULL THEN 'ma14'
            WHEN mean_28 IS NOT NULL THEN 'ma28' END AS method
FROM (SELECT *, avg(actual) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7,
             avg(actual) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS mean_14,
             avg(actual) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28
      FROM (SELECT coalesce(p.category_id, 'SIN_CATEGORIA') AS category_id, l.business_date,
                   CAST(sum(CAST(l.qty AS DECIMAL(18,4))) AS DOUBLE) AS actual
            FROM valid_lines l LEFT JOIN dim_product p ON l.product_id = p.product_id
            WHERE l.business_date >= DATE '2024-01-01' GROUP BY ALL)
      WINDOW w AS (PARTITION BY category_id ORDER BY business_date))
