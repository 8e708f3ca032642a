WITH h AS (SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, coalesce(payment_id, 'SIN_COD') AS code, doc_total
           FROM valid_headers
           WHERE business_date >= CAST(date_trunc('month', {AS_OF}) AS DATE) - INTERVAL 11 MONTH AND business_date <= last_day({AS_OF})),
a AS (SELECT month, code, sum(CAST(doc_total AS DECIMAL(18,4))) AS amt, count(*) AS n FROM h GROUP BY 1, 2),
months AS (SELECT CAST(generate_series AS DATE) AS month FROM generate_series(CAST(date_trunc('month', {AS_OF}) AS DATE) - INTERVAL 11 MONTH,
                                                                              CAST(date_trunc('month', {AS_OF}) AS DATE), INTERVAL 1 MONTH)),
g AS (SELECT m.month, c.code, coalesce(a.amt, 0) AS amt, coalesce(a.n, 0) AS n
      FROM months m CROSS JOIN (SELECT DISTINCT code FROM a) c LEFT JOIN a ON a.month = m.month AND a.code = c.code),
s AS (SELECT month, code AS payment_code, CAST(round(amt, 2) AS DOUBLE) AS amount, n AS docs,
             coalesce(CASE WHEN sum(amt) OVER (PARTITION BY month) <> 0
                           THEN round(CAST(amt AS DOUBLE) / CAST(sum(amt) OVER (PARTITION BY month) AS DOUBLE) * 100, 1) END, 0.0) AS share_pct
      FROM g)
SELECT *, lag(share_pct, 6) OVER (PARTITION BY payment_code ORDER BY month) AS share_6m_ago,
       round(share_pct - lag(share_pct, 6) OVER (PARTITION BY payment_code ORDER BY month), 1) AS delta_points
FROM s
