SELECT product_id, product_name, total FROM (
  SELECT product_id, product_name, count(*) OVER () AS total,
         row_number() OVER (ORDER BY product_name ASC NULLS LAST, product_id) AS pos
  FROM dim_product)
WHERE pos <= 50
