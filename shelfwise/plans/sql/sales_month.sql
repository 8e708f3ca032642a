WITH m0 AS (SELECT CAST(date_trunc('month', {AS_OF}) AS DATE) AS m),
p AS (SELECT product_id, sum(CAST(qty AS DECIMAL(18,4))) AS q, sum(CAST(line_total AS DECIMAL(18,4))) AS rev
      FROM valid_lines WHERE business_date BETWEEN (SELECT m FROM m0) AND last_day((SELECT m FROM m0)) GROUP BY 1),
mr AS (SELECT coalesce(round(sum(CAST(doc_total AS DECIMAL(18,4))), 2), 0) AS v FROM valid_headers
       WHERE business_date BETWEEN (SELECT m FROM m0) AND last_day((SELECT m FROM m0))),
pr AS (SELECT coalesce(round(sum(CAST(doc_total AS DECIMAL(18,4))), 2), 0) AS v FROM valid_headers
       WHERE business_date BETWEEN (SELECT m FROM m0) - INTERVAL 1 MONTH AND (SELECT m FROM m0) - 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rev DESC, p.product_id) AS INTEGER) AS rank, p.product_id,
         coalesce(d.unit, 'u') AS unit, CAST(round(q, 2) AS DOUBLE) AS qty, CAST(round(rev, 2) AS DOUBLE) AS revenue,
         round(CAST(round(rev, 2) AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) * 100, 2) AS share_pct,
         CAST((SELECT v FROM mr) AS DOUBLE) AS month_revenue, CAST((SELECT v FROM pr) AS DOUBLE) AS prev_revenue,
         CASE WHEN (SELECT v FROM pr) <> 0 THEN round(CAST((SELECT v FROM mr) - (SELECT v FROM pr) AS DOUBLE)
              / CAST((SELECT v FROM pr) AS DOUBLE) * 100, 1) END AS delta_pct,
         count(*) OVER () AS distinct_products
  FROM p LEFT JOIN dim_product d ON p.product_id = d.product_id)
WHERE rank <= 10
