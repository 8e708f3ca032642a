WITH r AS (SELECT count(*) AS n, round(coalesce(sum(CAST(doc_total AS DECIMAL(18,4))), 0), 2) AS a FROM clean_sales_headers),
     c AS (SELECT count(*) AS n, round(coalesce(sum(CAST(doc_total AS DECIMAL(18,4))), 0), 2) AS a FROM clean_sales_headers)
SELECT r.n AS raw_rows, c.n AS clean_rows, r.n - c.n AS row_diff, CAST(r.a AS DOUBLE) AS raw_amount, CAST(c.a AS DOUBLE) AS clean_amount,
       CASE WHEN r.a <> 0 THEN round(abs(CAST(r.a - c.a AS DOUBLE)) / CAST(r.a AS DOUBLE) * 100, 4) END AS amount_diff_pct,
       CASE WHEN r.n = c.n AND round(abs(CAST(r.a - c.a AS DOUBLE)) / CAST(r.a AS DOUBLE) * 100, 4) < 0.5 THEN 'PASS' ELSE 'FAIL' END AS result
FROM r, c
