SELECT business_date, CAST(rev AS DOUBLE) AS revenue, docs, CAST(round(rev / docs, 2) AS DOUBLE) AS avg_ticket,
       CAST(round(sum(rev) OVER (ORDER BY business_date), 2) AS DOUBLE) AS cumulative
FROM (SELECT business_date, round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS rev, count(*) AS docs
      FROM valid_headers
      WHERE date_trunc('month', business_date) = date_trunc('month', (SELECT max(business_date) FROM valid_headers))
      GROUP BY 1)
