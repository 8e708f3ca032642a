WITH u AS (SELECT 'invoice_headers' AS table_name, CAST(max(ingest_date) AS TIMESTAMP) AS last_load FROM invoice_headers
           UNION ALL SELECT 'invoice_lines', CAST(max(ingest_date) AS TIMESTAMP) FROM invoice_lines
           UNION ALL SELECT 'purchase_docs', CAST(max(ingest_date) AS TIMESTAMP) FROM purchase_docs
           UNION ALL SELECT 'purchase_lines', CAST(max(ingest_date) AS TIMESTAMP) FROM purchase_lines
           UNION ALL SELECT 'stock_moves', CAST(max(ingest_date) AS TIMESTAMP) FROM stock_moves),
n AS (SELECT max(last_load) + INTERVAL 1 HOUR AS now FROM u),
l AS (SELECT table_name, last_load, (epoch(n.now) - epoch(last_load)) / 3600 AS lag FROM u, n)
SELECT table_name, last_load, round(lag, 2) AS lag_hours,
       CASE WHEN last_load IS NULL THEN 'CRITICAL' WHEN lag < 2 THEN 'OK' WHEN lag < 6 THEN 'WARN' WHEN lag < 24 THEN 'STALE'
            ELSE 'CRITICAL' END AS status
FROM l
