SELECT (SELECT max(business_date) FROM valid_headers) AS max_sales_date,
       CAST(date_diff('day', (SELECT max(business_date) FROM valid_headers), {AS_OF}) AS INTEGER) AS lag_days,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_headers WHERE doc_id IS NOT NULL)
        WHERE CAST(doc_ts AS DATE) > {AS_OF} + 1) AS future_rows,
       {AS_OF} AS snapshot_date
