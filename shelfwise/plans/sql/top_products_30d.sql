SELECT CAST(rank AS INTEGER) AS rank, t.product_id, coalesce(p.product_name, t.product_id) AS product_name,
       CAST(q AS DOUBLE) AS qty, CAST(rev AS DOUBLE) AS revenue,
       round(CAST(rev AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) * 100, 2) AS share_pct
FROM (SELECT product_id, sum(CAST(qty AS DECIMAL(18,4))) AS q, sum(CAST(line_total AS DECIMAL(18,4))) AS rev,
             row_number() OVER (ORDER BY sum(CAST(line_total AS DECIMAL(18,4))) DESC, product_id) AS rank
      FROM valid_lines
      WHERE business_date BETWEEN (SELECT max(business_date) FROM valid_lines) - 30
                              AND (SELECT max(business_date) FROM valid_lines)
      GROUP BY 1) t
LEFT JOIN dim_product p ON t.product_id = p.product_id
QUALIFY rank <= 10
