SELECT d.business_date, CAST(round(coalesce(sum(CAST(doc_total AS DECIMAL(18,4))), 0), 2) AS DOUBLE) AS total, count(*) AS docs,
       (SELECT CAST(round(coalesce(sum(CAST(e.doc_total AS DECIMAL(18,4))), 0), 2) AS DOUBLE) FROM valid_purchase_docs e
        WHERE date_trunc('month', e.business_date) = date_trunc('month', d.business_date) AND e.business_date <= d.business_date) AS month_to_date
FROM valid_purchase_docs d GROUP BY d.business_date
