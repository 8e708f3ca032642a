SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY rev DESC, product_id) AS INTEGER) AS rank, product_id, CAST(q AS DOUBLE) AS qty,
         CAST(round(rev, 2) AS DOUBLE) AS revenue,
         round(CAST(round(rev, 2) AS DOUBLE) / CAST(sum(rev) OVER () AS DOUBLE) * 100, 2) AS share_pct,
         count(*) OVER () AS distinct_products
  FROM (SELECT product_id, sum(CAST(qty AS DECIMAL(18,4))) AS q, sum(CAST(line_total AS DECIMAL(18,4))) AS rev
        FROM valid_lines GROUP BY 1))
WHERE rank <= 10
