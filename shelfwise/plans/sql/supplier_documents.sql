WITH pl AS (SELECT * FROM valid_purchase_lines WHERE business_date BETWEEN {AS_OF} - 364 AND {AS_OF}),
sid AS (SELECT supplier_id FROM pl WHERE supplier_id IS NOT NULL GROUP BY 1
        ORDER BY sum(CAST(line_total AS DECIMAL(18,4))) DESC, supplier_id LIMIT 1)
SELECT product_id, CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE) AS qty,
       CAST(round(sum(CAST(line_total AS DECIMAL(18,4))), 2) AS DOUBLE) AS value, count(DISTINCT (doc_id, doc_class)) AS docs,
       max(business_date) AS last_date,
       CASE WHEN sum(CAST(qty AS DECIMAL(18,4))) <> 0 THEN round(CAST(round(sum(CAST(line_total AS DECIMAL(18,4))), 2) AS DOUBLE)
            / CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE), 2) END AS avg_cost
FROM pl WHERE supplier_id = (SELECT supplier_id FROM sid) GROUP BY 1
