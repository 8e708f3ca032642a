SELECT doc_id, doc_class, coalesce(payment_id, 'SIN_COD') AS payment_code,
       CASE coalesce(payment_id, 'SIN_COD')
         WHEN 'F01' THEN 'Contado/Efectivo' WHEN 'F02' THEN 'Tarjeta crédito' WHEN 'F03' THEN 'Tarjeta débito'
         WHEN 'F04' THEN 'Transferencia' WHEN 'F05' THEN 'Crédito a 30 días' WHEN 'F06' THEN 'Crédito a 60 días'
         WHEN 'F07' THEN 'Crédito a 90 días' WHEN 'F08' THEN 'Cheque' WHEN 'F09' THEN 'Nequi/Daviplata'
         WHEN 'F10' THEN 'Bono/Voucher' WHEN 'SIN_COD' THEN 'Sin clasificar' ELSE payment_id END AS payment_label,
       coalesce(seller_id, 'SIN_ASIGNAR') AS seller_bucket, coalesce(customer_id, 'Consumidor final') AS customer_bucket
FROM valid_headers
