WITH el AS (
  SELECT l.product_id, l.business_date, l.qty, l.line_total,
         round(CAST(l.line_total AS DECIMAL(18,4)) - CAST((CASE WHEN l.unit_cost IS NOT NULL AND l.unit_cost <> 0 THEN l.unit_cost
               WHEN c.last_cost IS NOT NULL THEN c.last_cost ELSE 0.0 END) * l.qty AS DECIMAL(18,4)), 2) AS margin
  FROM valid_lines l LEFT JOIN last_purchase_cost c ON l.product_id = c.product_id
  WHERE l.business_date BETWEEN {AS_OF} - 59 AND {AS_OF}),
s AS (SELECT product_id,
             sum(CAST(line_total AS DECIMAL(18,4))) FILTER (WHERE business_date >= {AS_OF} - 29) AS rev,
             sum(CAST(margin AS DECIMAL(18,4))) FILTER (WHERE business_date >= {AS_OF} - 29) AS m,
             sum(CAST(qty AS DECIMAL(18,4))) FILTER (WHERE business_date >= {AS_OF} - 29) AS u,
             count(*) FILTER (WHERE business_date >= {AS_OF} - 29) AS n,
             sum(CAST(line_total AS DECIMAL(18,4))) FILTER (WHERE business_date < {AS_OF} - 29) AS prev
      FROM el GROUP BY 1),
b AS (SELECT product_id, sum(CAST(qty AS DECIMAL(18,4))) AS bu, sum(CAST(line_total AS DECIMAL(18,4))) AS bv
      FROM valid_purchase_lines WHERE business_date BETWEEN {AS_OF} - 29 AND {AS_OF} GROUP BY 1),
u AS (SELECT coalesce(s.product_id, b.product_id) AS product_id, s.*, b.bu, b.bv FROM s FULL OUTER JOIN b ON s.product_id = b.product_id
      WHERE coalesce(s.n, 0) > 0 OR b.bu IS NOT NULL OR b.bv IS NOT NULL),
t AS (SELECT product_id, CAST(round(coalesce(rev, 0), 2) AS DOUBLE) AS revenue, CAST(round(coalesce(m, 0), 2) AS DOUBLE) AS margin,
             CAST(round(coalesce(u, 0), 2) AS DOUBLE) AS units, CAST(round(coalesce(bu, 0), 2) AS DOUBLE) AS bought_units,
             CAST(round(coalesce(bv, 0), 2) AS DOUBLE) AS bought_value,
             CASE WHEN coalesce(bu, 0) <> 0 THEN round(CAST(round(coalesce(u, 0), 2) AS DOUBLE) / CAST(round(bu, 2) AS DOUBLE), 2) END AS sell_buy_ratio,
             CAST(round(coalesce(prev, 0), 2) AS DOUBLE) AS prev_revenue,
             CASE WHEN round(coalesce(prev, 0), 2) <> 0 THEN round(CAST(round(coalesce(rev, 0), 2) - round(prev, 2) AS DOUBLE)
                  / CAST(round(prev, 2) AS DOUBLE) * 100, 1) END AS delta_pct
      FROM u)
SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS pareto_rank FROM t
