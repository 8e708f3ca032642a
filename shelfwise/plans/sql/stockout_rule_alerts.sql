SELECT product_id, CAST(q7 AS DOUBLE) / 7 AS daily_demand, stock,
       CAST(round(CAST(stock AS DECIMAL(18,4)) * 7 / q7) AS INTEGER) AS days_to_stockout,
       CASE WHEN round(CAST(stock AS DECIMAL(18,4)) * 7 / q7) <= 3 THEN 'alta'
            WHEN round(CAST(stock AS DECIMAL(18,4)) * 7 / q7) <= 7 THEN 'media' ELSE 'baja' END AS urgency
FROM (SELECT w.product_id, w.q7, coalesce(s.stock, 0.0) AS stock
      FROM (SELECT product_id, sum(CAST(qty AS DECIMAL(18,4))) AS q7 FROM valid_lines
            WHERE business_date BETWEEN (SELECT max(business_date) FROM valid_lines) - 7
                                    AND (SELECT max(business_date) FROM valid_lines) GROUP BY 1) w
      LEFT JOIN current_stock_flow s ON w.product_id = s.product_id)
WHERE q7 > 0 AND CAST(stock AS DECIMAL(18,4)) * 7 <= q7 * 14
