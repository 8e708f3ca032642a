SELECT doc_id, doc_class, product_id, CAST(item AS VARCHAR) AS item,
       regexp_replace(regexp_replace(CAST(CAST(qty AS DECIMAL(38,9)) AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') AS qty,
       regexp_replace(regexp_replace(CAST(CAST(line_total AS DECIMAL(38,9)) AS VARCHAR), '(\.\d*?)0+$', '\1'), '\.$', '') AS line_total
FROM clean_sales_lines
