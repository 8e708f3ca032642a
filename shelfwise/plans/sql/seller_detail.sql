WITH cur AS (SELECT * FROM valid_headers WHERE business_date BETWEEN CAST(date_trunc('month', {AS_OF}) AS DATE) AND {AS_OF}),
sid AS (SELECT seller_id FROM cur WHERE seller_id IS NOT NULL GROUP BY 1 ORDER BY sum(CAST(doc_total AS DECIMAL(18,4))) DESC, seller_id LIMIT 1),
mine AS (SELECT * FROM cur WHERE seller_id = (SELECT seller_id FROM sid)),
prev AS (SELECT round(coalesce(sum(CAST(doc_total AS DECIMAL(18,4))), 0), 2) AS v FROM valid_headers
         WHERE seller_id = (SELECT seller_id FROM sid)
           AND business_date BETWEEN CAST(date_trunc('month', {AS_OF}) AS DATE) - INTERVAL 1 MONTH AND CAST(date_trunc('month', {AS_OF}) AS DATE) - 1),
k AS (SELECT round(coalesce(sum(CAST(doc_total AS DECIMAL(18,4))), 0), 2) AS rev, count(*) AS docs FROM mine)
SELECT (SELECT seller_id FROM sid) AS seller_id, CAST(rev AS DOUBLE) AS revenue, docs,
       coalesce(CAST(round(rev / nullif(docs, 0), 2) AS DOUBLE), 0.0) AS avg_ticket,
       (SELECT count(DISTINCT l.product_id) FROM valid_lines l JOIN mine m ON l.doc_id = m.doc_id AND l.doc_class = m.doc_class) AS distinct_products,
       CAST((SELECT v FROM prev) AS DOUBLE) AS prev_revenue,
       CASE WHEN (SELECT v FROM prev) <> 0 THEN round(CAST(rev - (SELECT v FROM prev) AS DOUBLE) / CAST((SELECT v FROM prev) AS DOUBLE) * 100, 1) END AS delta_pct
FROM k
