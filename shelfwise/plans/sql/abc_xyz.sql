SELECT coalesce(x.product_id, a.product_id) AS product_id, x.cv,
       CASE WHEN x.cv < 0.5 THEN 'X' WHEN x.cv < 1 THEN 'Y' ELSE 'Z' END AS xyz,
       coalesce(a.abc, 'C') AS abc,
       coalesce(a.abc, 'C') || CASE WHEN x.cv < 0.5 THEN 'X' WHEN x.cv < 1 THEN 'Y' ELSE 'Z' END AS bucket
FROM (SELECT product_id,
             CASE WHEN count(*) >= 2 AND avg(q) <> 0 THEN round(stddev_samp(q) / avg(q), 4) END AS cv
      FROM (SELECT product_id, business_date, CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE) AS q
            FROM daily_sales_sku WHERE business_date BETWEEN {AS_OF} - 90 AND {AS_OF} GROUP BY ALL)
      GROUP BY 1) x
FULL OUTER JOIN latest_abc a ON x.product_id = a.product_id
