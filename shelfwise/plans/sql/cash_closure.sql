WITH d AS (SELECT max(business_date) AS d FROM valid_headers),
h AS (SELECT *, coalesce(payment_id, 'SIN_COD') AS code FROM valid_headers WHERE business_date = (SELECT d FROM d)),
top5 AS (SELECT list(doc_id ORDER BY doc_total DESC, doc_ts, doc_id) AS l FROM (
           SELECT * FROM h ORDER BY doc_total DESC, doc_ts, doc_id LIMIT 5))
SELECT code AS payment_code,
       CASE code WHEN 'F01' THEN 'Contado/Efectivo' WHEN 'F02' THEN 'Tarjeta crédito' WHEN 'F03' THEN 'Tarjeta débito'
         WHEN 'F04' THEN 'Transferencia' WHEN 'F05' THEN 'Crédito a 30 días' WHEN 'F06' THEN 'Crédito a 60 días'
         WHEN 'F07' THEN 'Crédito a 90 días' WHEN 'F08' THEN 'Cheque' WHEN 'F09' THEN 'Nequi/Daviplata'
         WHEN 'F10' THEN 'Bono/Voucher' WHEN 'SIN_COD' THEN 'Sin clasificar' ELSE code END AS payment_label,
       count(*) AS docs, CAST(round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS DOUBLE) AS amount,
       round(CAST(sum(CAST(doc_total AS DECIMAL(18,4))) AS DOUBLE) / CAST((SELECT sum(CAST(doc_total AS DECIMAL(18,4))) FROM h) AS DOUBLE) * 100, 1) AS share_pct,
       CAST(round(round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) / count(*), 2) AS DOUBLE) AS avg_ticket,
       (SELECT l FROM top5) AS largest_docs
FROM h GROUP BY code
