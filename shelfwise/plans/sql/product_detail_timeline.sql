WITH pid AS (SELECT product_id FROM valid_lines GROUP BY 1 ORDER BY sum(CAST(line_total AS DECIMAL(18,4))) DESC, product_id LIMIT 1),
months AS (SELECT CAST(generate_series AS DATE) AS month FROM generate_series(CAST(date_trunc('month', {AS_OF}) AS DATE) - INTERVAL 17 MONTH,
                                                                              CAST(date_trunc('month', {AS_OF}) AS DATE), INTERVAL 1 MONTH)),
b AS (SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, sum(CAST(qty AS DECIMAL(18,4))) AS q, sum(CAST(line_total AS DECIMAL(18,4))) AS v
      FROM valid_purchase_lines WHERE product_id = (SELECT product_id FROM pid) GROUP BY 1),
s AS (SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, sum(CAST(qty AS DECIMAL(18,4))) AS q, sum(CAST(line_total AS DECIMAL(18,4))) AS v
      FROM valid_lines WHERE product_id = (SELECT product_id FROM pid) GROUP BY 1)
SELECT months.month, CAST(round(coalesce(b.q, 0), 2) AS DOUBLE) AS bought_qty, CAST(round(coalesce(b.v, 0), 2) AS DOUBLE) AS bought_value,
       CAST(round(coalesce(s.q, 0), 2) AS DOUBLE) AS sold_qty, CAST(round(coalesce(s.v, 0), 2) AS DOUBLE) AS sold_value
FROM months LEFT JOIN b ON months.month = b.month LEFT JOIN s ON months.month = s.month
