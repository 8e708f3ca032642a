WITH p AS (SELECT CAST(date_trunc('month', max(business_date)) AS DATE) AS s, last_day(max(business_date)) AS e FROM clean_sales_headers),
r AS (SELECT round(coalesce(sum(CAST(doc_total AS DECIMAL(18,4))), 0), 2) AS v FROM h_latest, p
      WHERE status IN ('A', 'B') AND CAST(doc_ts AS DATE) BETWEEN p.s AND p.e),
c AS (SELECT round(coalesce(sum(CAST(doc_total AS DECIMAL(18,4))), 0), 2) AS v FROM clean_sales_headers, p
      WHERE business_date BETWEEN p.s AND p.e)
SELECT p.s AS period_start, p.e AS period_end, CAST(r.v AS DOUBLE) AS raw_amount, CAST(c.v AS DOUBLE) AS clean_amount,
       CASE WHEN r.v <> 0 THEN round(abs(CAST(r.v - c.v AS DOUBLE)) / CAST(r.v AS DOUBLE) * 100, 4) END AS diff_pct,
       CASE WHEN round(abs(CAST(r.v - c.v AS DOUBLE)) / CAST(r.v AS DOUBLE) * 100, 4) < 0.5 THEN 'PASS' ELSE 'FAIL' END AS result
FROM p, r, c
