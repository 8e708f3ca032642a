SELECT supplier_id, count(*) AS docs, CAST(round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS DOUBLE) AS total,
       min(business_date) AS first_purchase, max(business_date) AS last_purchase
FROM valid_purchase_docs WHERE business_date BETWEEN {AS_OF} - 364 AND {AS_OF}
GROUP BY 1
