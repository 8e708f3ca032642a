WITH pid AS (SELECT product_id FROM valid_lines GROUP BY 1 ORDER BY sum(CAST(line_total AS DECIMAL(18,4))) DESC, product_id LIMIT 1),
sl AS (SELECT * FROM valid_lines WHERE product_id = (SELECT product_id FROM pid)),
pl AS (SELECT * FROM valid_purchase_lines WHERE product_id = (SELECT product_id FROM pid)),
docs AS (
  SELECT * FROM (SELECT 'venta' AS side, doc_id, doc_class, business_date, CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE) AS qty,
                        CAST(round(sum(CAST(line_total AS DECIMAL(18,4))), 2) AS DOUBLE) AS amount,
                        row_number() OVER (ORDER BY business_date DESC, doc_id DESC, doc_class DESC) AS k
                 FROM sl GROUP BY doc_id, doc_class, business_date) WHERE k <= 50
  UNION ALL
  SELECT * FROM (SELECT 'compra', doc_id, doc_class, business_date, CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE),
                        CAST(round(sum(CAST(line_total AS DECIMAL(18,4))), 2) AS DOUBLE),
                        row_number() OVER (ORDER BY business_date DESC, doc_id DESC, doc_class DESC) AS k
                 FROM pl GROUP BY doc_id, doc_class, business_date) WHERE k <= 50)
SELECT side, doc_id, doc_class, business_date, qty, amount,
       (SELECT CAST(round(coalesce(sum(CAST(qty AS DECIMAL(18,4))), 0), 2) AS DOUBLE) FROM sl) AS total_sold,
       (SELECT CAST(round(coalesce(sum(CAST(qty AS DECIMAL(18,4))), 0), 2) AS DOUBLE) FROM pl) AS total_bought,
       (SELECT last_cost FROM last_purchase_cost WHERE product_id = (SELECT product_id FROM pid)) AS last_cost,
       (SELECT unit_price FROM sl ORDER BY business_date DESC, doc_id DESC, item DESC LIMIT 1) AS last_price
FROM docs
