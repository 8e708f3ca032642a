WITH c AS (
  SELECT category_id, business_date, actual,
         coalesce(avg(actual) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
                  avg(actual) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
                  avg(actual) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) AS predicted
  FROM (SELECT coalesce(p.category_id, 'SIN_CATEGORIA') AS category_id, l.business_date,
               CAST(sum(CAST(l.qty AS DECIMAL(18,4))) AS DOUBLE) AS actual
        FROM valid_lines l LEFT JOIN dim_product p ON l.product_id = p.product_id
        WHERE l.business_date >= DATE '2024-01-01' GROUP BY ALL)
  WINDOW w AS (PARTITION BY category_id ORDER BY business_date)),
r AS (SELECT * FROM c WHERE business_date BETWEEN {AS_OF} - 29 AND {AS_OF}),
t AS (SELECT CASE WHEN sum(actual) FILTER (WHERE predicted IS NOT NULL) <> 0
                  THEN round(sum(abs(actual - predicted)) / sum(actual) FILTER (WHERE predicted IS NOT NULL) * 100, 2) END AS wape,
             CASE WHEN count(*) > 0 THEN round(count(predicted) / count(*) * 100, 1) END AS cov FROM r),
s AS (SELECT category_id, sum(actual) AS real_qty, sum(predicted) AS pred_qty,
             CASE WHEN sum(predicted) <> 0 THEN round((sum(actual) - sum(predicted)) / sum(predicted) * 100, 1) END AS deviation_pct
      FROM r GROUP BY 1)
SELECT category_id, real_qty, pred_qty, deviation_pct, (SELECT wape FROM t) AS overall_wape, (SELECT cov FROM t) AS coverage_pct,
       (SELECT count(*) FROM s) AS total_categories
FROM s ORDER BY real_qty DESC, category_id LIMIT 5
