SELECT month, CAST(rev AS DOUBLE) AS revenue, docs, CAST(round(rev / docs, 2) AS DOUBLE) AS avg_ticket,
       (SELECT min(business_date) FROM valid_headers) AS first_sale_date
FROM (SELECT CAST(date_trunc('month', business_date) AS DATE) AS month,
             round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS rev, count(*) AS docs
      FROM valid_headers
      WHERE business_date >= CAST(date_trunc('month', {AS_OF}) AS DATE) - INTERVAL 11 MONTH
        AND business_date <= last_day({AS_OF})
      GROUP BY 1)
