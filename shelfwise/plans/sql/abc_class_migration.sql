WITH m AS (SELECT DISTINCT month FROM abc_monthly WHERE month > (SELECT min(month) FROM abc_monthly)
           UNION SELECT CAST(month + INTERVAL 1 MONTH AS DATE) FROM abc_monthly WHERE month < (SELECT max(month) FROM abc_monthly)),
p AS (SELECT DISTINCT product_id FROM abc_monthly)
SELECT m.month, coalesce(b.abc, 'none') AS from_class, coalesce(n.abc, 'none') AS to_class, count(*) AS products,
       CAST(round(coalesce(sum(CAST(b.revenue AS DECIMAL(18,4))), 0), 2) AS DOUBLE) AS prev_revenue,
       CAST(round(coalesce(sum(CAST(n.revenue AS DECIMAL(18,4))), 0), 2) AS DOUBLE) AS revenue
FROM m CROSS JOIN p
LEFT JOIN abc_monthly b ON b.product_id = p.product_id AND b.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN abc_monthly n ON n.product_id = p.product_id AND n.month = m.month
WHERE b.abc IS NOT NULL OR n.abc IS NOT NULL
GROUP BY 1, 2, 3
