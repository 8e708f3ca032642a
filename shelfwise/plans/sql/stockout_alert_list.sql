WITH a AS (
  SELECT product_id, stock, CAST(round(CAST(stock AS DECIMAL(18,4)) * 7 / q7) AS INTEGER) AS d
  FROM (SELECT w.product_id, w.q7, coalesce(s.stock, 0.0) AS stock
        FROM (SELECT product_id, sum(CAST(qty AS DECIMAL(18,4))) AS q7 FROM valid_lines
              WHERE business_date BETWEEN (SELECT max(business_date) FROM valid_lines) - 7
                                      AND (SELECT max(business_date) FROM valid_lines) GROUP BY 1) w
        LEFT JOIN current_stock_flow s ON w.product_id = s.product_id)
  WHERE q7 > 0 AND CAST(stock AS DECIMAL(18,4)) * 7 <= q7 * 14)
SELECT CAST(row_number() OVER (ORDER BY CASE u WHEN 'alta' THEN 1 WHEN 'media' THEN 2 ELSE 3 END, d, product_id) AS INTEGER) AS position,
       product_id, u AS urgency, d AS days_to_stockout, stock
FROM (SELECT *, CASE WHEN d <= 3 THEN 'alta' WHEN d <= 7 THEN 'media' ELSE 'baja' END AS u FROM a)
