WITH t AS (SELECT tenant FROM expenses GROUP BY 1 ORDER BY count(*) DESC, tenant LIMIT 1),
m AS (SELECT month, sum(CAST(amount AS DECIMAL(18,4))) AS tot
      FROM (SELECT DISTINCT * FROM expenses WHERE tenant = (SELECT tenant FROM t) AND amount IS NOT NULL) GROUP BY 1),
d AS (SELECT CAST(g.generate_series AS DATE) AS d FROM generate_series({AS_OF} - 364, {AS_OF}, INTERVAL 1 DAY) g)
SELECT d.d, CAST(m.tot AS DOUBLE) / day(last_day(d.d)) AS daily_expense
FROM d JOIN m ON strftime(d.d, '%Y-%m') = m.month
