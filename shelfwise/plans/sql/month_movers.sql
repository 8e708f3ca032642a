WITH p AS (
  SELECT product_id,
         round(coalesce(sum(CASE WHEN business_date >= CAST(date_trunc('month', {AS_OF}) AS DATE) THEN CAST(line_total AS DECIMAL(18,4)) END), 0), 2) AS r,
         round(coalesce(sum(CASE WHEN business_date < CAST(date_trunc('month', {AS_OF}) AS DATE) THEN CAST(line_total AS DECIMAL(18,4)) END), 0), 2) AS pr
  FROM valid_lines
  WHERE business_date BETWEEN CAST(date_trunc('month', {AS_OF}) AS DATE) - INTERVAL 1 MONTH AND last_day({AS_OF})
  GROUP BY 1),
c AS (SELECT *, r - pr AS d FROM p WHERE r > 50000 OR pr > 50000)
SELECT * FROM (
  SELECT 'up' AS direction, CAST(row_number() OVER (ORDER BY d DESC, product_id) AS INTEGER) AS rank, product_id,
         CAST(r AS DOUBLE) AS revenue, CAST(pr AS DOUBLE) AS prev_revenue, CAST(d AS DOUBLE) AS delta
  FROM c WHERE d > 0
  UNION ALL
  SELECT 'down', CAST(row_number() OVER (ORDER BY d ASC, product_id) AS INTEGER), product_id,
         CAST(r AS DOUBLE), CAST(pr AS DOUBLE), CAST(d AS DOUBLE)
  FROM c WHERE d < 0)
WHERE rank <= 3
