SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rev DESC, seller) AS INTEGER) AS rank, seller, CAST(rev AS DOUBLE) AS revenue,
         docs, CAST(round(rev / docs, 2) AS DOUBLE) AS avg_ticket
  FROM (SELECT coalesce(seller_id, 'SIN_ASIGNAR') AS seller, round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS rev,
               count(*) AS docs
        FROM valid_headers WHERE business_date BETWEEN CAST(date_trunc('month', {AS_OF}) AS DATE) AND {AS_OF}
        GROUP BY 1))
WHERE rank <= 10
