SELECT product_id, CAST(round(sum(CAST(qty AS DECIMAL(18,4))), 2) AS DOUBLE) AS qty,
       CAST(round(sum(CAST(line_total AS DECIMAL(18,4))), 2) AS DOUBLE) AS revenue,
       (SELECT CAST(round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS DOUBLE) FROM valid_headers
        WHERE business_date = (SELECT max(business_date) FROM valid_headers)) AS day_revenue,
       (SELECT count(*) FROM valid_headers WHERE business_date = (SELECT max(business_date) FROM valid_headers)) AS day_docs
FROM valid_lines WHERE business_date = (SELECT max(business_date) FROM valid_headers)
GROUP BY 1
