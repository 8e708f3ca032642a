SELECT *, abc || xyz AS bucket FROM (
  SELECT *, CASE WHEN value_spread < 0.5 THEN 'X' WHEN value_spread < 1 THEN 'Y' ELSE 'Z' END AS xyz FROM (
    SELECT a.month, a.product_id, a.revenue, s.sale_days, round(coalesce(s.sd, 0) / a.revenue, 4) AS value_spread, a.abc
    FROM abc_monthly a JOIN (
      SELECT product_id, CAST(date_trunc('month', business_date) AS DATE) AS month, count(*) AS sale_days, stddev_samp(v) AS sd
      FROM (SELECT product_id, business_date,
                   CAST(round(sum(CAST(unit_price * qty - coalesce(discount_amt, 0) AS DECIMAL(18,4))), 2) AS DOUBLE) AS v
            FROM valid_lines GROUP BY ALL) GROUP BY ALL) s ON s.month = a.month AND s.product_id = a.product_id))
