WITH d AS (SELECT *, CAST(date_trunc('month', business_date) AS DATE) AS month FROM valid_purchase_docs),
m AS (SELECT month, CAST(round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS DOUBLE) AS total, count(*) AS docs,
             count(DISTINCT supplier_id) AS suppliers FROM d GROUP BY 1),
s AS (SELECT month, list(supplier_id ORDER BY v DESC, supplier_id) FILTER (WHERE k <= 10) AS top_suppliers FROM (
        SELECT month, supplier_id, v, row_number() OVER (PARTITION BY month ORDER BY v DESC, supplier_id) AS k FROM (
          SELECT month, supplier_id, sum(CAST(doc_total AS DECIMAL(18,4))) AS v FROM d WHERE supplier_id IS NOT NULL GROUP BY 1, 2))
      GROUP BY 1),
p AS (SELECT month, list(product_id ORDER BY v DESC NULLS LAST, product_id) FILTER (WHERE k <= 15) AS top_products FROM (
        SELECT month, product_id, v, row_number() OVER (PARTITION BY month ORDER BY v DESC NULLS LAST, product_id) AS k FROM (
          SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, product_id, sum(CAST(line_total AS DECIMAL(18,4))) AS v
          FROM valid_purchase_lines GROUP BY 1, 2))
      GROUP BY 1)
SELECT m.month, total, docs, suppliers, coalesce(top_suppliers, []) AS top_suppliers, coalesce(top_products, []) AS top_products
FROM m LEFT JOIN s ON m.month = s.month LEFT JOIN p ON m.month = p.month
