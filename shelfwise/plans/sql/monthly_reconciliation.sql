SELECT coalesce(r.year, c.year) AS year, coalesce(r.month, c.month) AS month, coalesce(r.n, 0) AS raw_rows,
       CAST(coalesce(r.a, 0) AS DOUBLE) AS raw_amount, coalesce(c.n, 0) AS clean_rows, CAST(coalesce(c.a, 0) AS DOUBLE) AS clean_amount
FROM (SELECT year(doc_ts) AS year, month(doc_ts) AS month, count(*) AS n, round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS a
      FROM (SELECT DISTINCT * FROM invoice_headers WHERE doc_id IS NOT NULL) GROUP BY 1, 2) r
FULL OUTER JOIN (SELECT year(business_date) AS year, month(business_date) AS month, count(*) AS n,
                        round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS a
                 FROM clean_sales_headers GROUP BY 1, 2) c ON r.year = c.year AND r.month = c.month
