WITH d AS (SELECT * FROM valid_purchase_docs WHERE business_date BETWEEN {AS_OF} - 364 AND {AS_OF} AND supplier_id IS NOT NULL),
s AS (SELECT supplier_id, round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS t, count(*) AS docs, min(business_date) AS fp,
             max(business_date) AS lp, count(DISTINCT business_date) AS nd FROM d GROUP BY 1),
ls AS (SELECT product_id, supplier_id FROM (
         SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY business_date DESC, doc_id DESC, doc_class DESC, item DESC) AS rn
         FROM valid_purchase_lines WHERE business_date <= {AS_OF}) WHERE rn = 1),
dep AS (SELECT ls.supplier_id, sum(v) AS dep FROM (
          SELECT product_id, sum(CAST(line_total AS DECIMAL(18,4))) AS v FROM valid_lines
          WHERE business_date BETWEEN {AS_OF} - 364 AND {AS_OF} GROUP BY 1) x JOIN ls ON x.product_id = ls.product_id GROUP BY 1),
r AS (SELECT s.*, CAST(t AS DOUBLE) / CAST(sum(t) OVER () AS DOUBLE) AS share, row_number() OVER (ORDER BY t DESC, s.supplier_id) AS rk,
             dep.dep FROM s LEFT JOIN dep ON s.supplier_id = dep.supplier_id),
k AS (SELECT round(sum(power(share * 100, 2)), 1) AS hhi, round(sum(share) FILTER (WHERE rk <= 1) * 100, 2) AS t1,
             round(sum(share) FILTER (WHERE rk <= 3) * 100, 2) AS t3, round(sum(share) FILTER (WHERE rk <= 5) * 100, 2) AS t5 FROM r)
SELECT supplier_id, CAST(t AS DOUBLE) AS total, share, docs, fp AS first_purchase, lp AS last_purchase,
       CASE WHEN nd > 1 THEN round(date_diff('day', fp, lp) / (nd - 1), 1) END AS mean_gap_days,
       CAST(round(coalesce(dep, 0), 2) AS DOUBLE) AS dependent_revenue, k.hhi, k.t1 AS top1, k.t3 AS top3, k.t5 AS top5,
       CASE WHEN k.hhi > 2500 THEN 'alto' WHEN k.hhi > 1500 THEN 'medio' ELSE 'bajo' END AS risk
FROM r, k
