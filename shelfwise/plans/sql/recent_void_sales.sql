SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY doc_ts DESC, doc_id DESC, doc_class DESC) AS INTEGER) AS position,
         doc_id, doc_class, doc_ts, doc_total
  FROM clean_sales_headers WHERE status = 'A' AND business_date >= {AS_OF} - 30)
WHERE position <= 50
