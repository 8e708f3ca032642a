WITH p AS (SELECT CAST(date_trunc('month', max(business_date)) AS DATE) AS s, last_day(max(business_date)) AS e FROM daily_sales_sku),
m AS (SELECT round(coalesce(sum(CAST(revenue AS DECIMAL(18,4))), 0), 2) AS v FROM daily_sales_sku, p WHERE business_date BETWEEN p.s AND p.e),
l AS (SELECT round(coalesce(sum(CAST(unit_price * qty - coalesce(discount_amt, 0) AS DECIMAL(18,4))), 0), 2) AS v
      FROM valid_lines, p WHERE business_date BETWEEN p.s AND p.e)
SELECT p.s AS period_start, p.e AS period_end, CAST(m.v AS DOUBLE) AS mart_revenue, CAST(l.v AS DOUBLE) AS line_revenue,
       CASE WHEN l.v <> 0 THEN round(abs(CAST(m.v - l.v AS DOUBLE)) / CAST(l.v AS DOUBLE) * 100, 4) END AS diff_pct,
       CASE WHEN round(abs(CAST(m.v - l.v AS DOUBLE)) / CAST(l.v AS DOUBLE) * 100, 4) < 0.5 THEN 'PASS' ELSE 'FAIL' END AS result
FROM p, m, l
