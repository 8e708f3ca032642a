WITH c AS (
  SELECT category_id, business_date, actual,
         coalesce(avg(actual) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
                  avg(actual) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
                  avg(actual) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) AS predicted
  FROM (SELECT coalesce(p.category_id, 'SIN_CATEGORIA') AS category_id, l.business_date,
               CAST(sum(CAST(l.qty AS DECIMAL(18,4))) AS DOUBLE) AS actual
        FROM valid_lines l LEFT JOIN dim_product p ON l.product_id = p.product_id
        WHERE l.business_date >= DATE '2024-01-01' GROUP BY ALL)
  WINDOW w AS (PARTITION BY category_id ORDER BY business_date))
SELECT category_id, week_start, real_qty, pred_qty, deviation_pct,
       CASE WHEN deviation_pct IS NULL THEN 'UNKNOWN' WHEN deviation_pct > 30 THEN 'HIGH'
            WHEN deviation_pct > 15 THEN 'MEDIUM' ELSE 'OK' END AS level
FROM (SELECT category_id, CAST(date_trunc('week', business_date) AS DATE) AS week_start, sum(actual) AS real_qty,
             sum(predicted) AS pred_qty,
             CASE WHEN sum(predicted) <> 0 THEN round(abs(sum(actual) - sum(predicted)) / sum(predicted) * 100, 2) END AS deviation_pct
      FROM c WHERE predicted IS NOT NULL AND business_date BETWEEN {AS_OF} - 29 AND {AS_OF} GROUP BY 1, 2)
