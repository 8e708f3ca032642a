WITH t AS (SELECT tenant FROM expenses GROUP BY 1 ORDER BY count(*) DESC, tenant LIMIT 1),
rng AS (SELECT {AS_OF} - 89 AS lo, least({AS_OF}, (SELECT max(business_date) FROM valid_lines)) AS hi),
m AS (SELECT month, sum(CAST(amount AS DECIMAL(18,4))) AS tot
      FROM (SELECT DISTINCT * FROM expenses WHERE tenant = (SELECT tenant FROM t) AND amount IS NOT NULL) GROUP BY 1),
days AS (SELECT CAST(generate_series AS DATE) AS d FROM rng, generate_series(rng.lo, rng.hi, INTERVAL 1 DAY)),
s AS (SELECT l.business_date AS d, sum(CAST(l.line_total AS DECIMAL(18,4))) AS rev,
             sum(CAST((CASE WHEN l.unit_cost IS NOT NULL AND l.unit_cost <> 0 THEN l.unit_cost WHEN c.last_cost IS NOT NULL
                  THEN c.last_cost ELSE 0.0 END) * l.qty AS DECIMAL(18,4))) AS cogs
      FROM valid_lines l LEFT JOIN last_purchase_cost c ON l.product_id = c.product_id, rng
      WHERE l.business_date BETWEEN rng.lo AND rng.hi GROUP BY 1),
x AS (SELECT days.d, round(coalesce(s.rev, 0), 2) AS revenue, round(coalesce(s.cogs, 0), 2) AS cogs,
             CAST(round(coalesce(CAST(m.tot AS DOUBLE) / day(last_day(days.d)), 0.0), 2) AS DECIMAL(18,2)) AS expenses
      FROM days LEFT JOIN s ON days.d = s.d LEFT JOIN m ON strftime(days.d, '%Y-%m') = m.month)
SELECT d, CAST(revenue AS DOUBLE) AS revenue, CAST(cogs AS DOUBLE) AS cogs, CAST(expenses AS DOUBLE) AS expenses,
       CAST(revenue - cogs AS DOUBLE) AS gross, CAST(revenue - cogs - expenses AS DOUBLE) AS net,
       CASE WHEN revenue <> 0 THEN round(CAST(revenue - cogs AS DOUBLE) / CAST(revenue AS DOUBLE) * 100, 1) END AS gross_margin_pct,
       CASE WHEN revenue <> 0 THEN round(CAST(revenue - cogs - expenses AS DOUBLE) / CAST(revenue AS DOUBLE) * 100, 1) END AS net_margin_pct,
       CAST(sum(revenue - cogs - expenses) OVER (ORDER BY d) AS DOUBLE) AS balance
FROM x
