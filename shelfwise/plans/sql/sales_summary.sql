SELECT month, CAST(rev AS DOUBLE) AS revenue, docs, CAST(round(rev / docs, 2) AS DOUBLE) AS avg_ticket,
       CASE WHEN k = 1 AND prev <> 0 THEN round(CAST(rev - prev AS DOUBLE) / CAST(prev AS DOUBLE) * 100, 1) END AS delta_pct
FROM (SELECT *, row_number() OVER (ORDER BY month DESC) AS k, lead(rev) OVER (ORDER BY month DESC) AS prev
      FROM (SELECT CAST(date_trunc('month', business_date) AS DATE) AS month,
                   round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS rev, count(*) AS docs
            FROM valid_headers
            WHERE business_date BETWEEN (SELECT max(business_date) FROM valid_headers) - 60
                                    AND (SELECT max(business_date) FROM valid_headers)
            GROUP BY 1))
WHERE k <= 2
