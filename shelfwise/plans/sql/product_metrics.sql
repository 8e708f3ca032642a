WITH el AS (
  SELECT l.product_id, l.qty, l.line_total,
         round(CAST(l.line_total AS DECIMAL(18,4)) - CAST((CASE WHEN l.unit_cost IS NOT NULL AND l.unit_cost <> 0 THEN l.unit_cost
               WHEN c.last_cost IS NOT NULL THEN c.last_cost ELSE 0.0 END) * l.qty AS DECIMAL(18,4)), 2) AS margin
  FROM valid_lines l LEFT JOIN last_purchase_cost c ON l.product_id = c.product_id
  WHERE l.business_date BETWEEN {AS_OF} - 180 AND {AS_OF}),
win AS (SELECT product_id, round(sum(CAST(line_total AS DECIMAL(18,4))), 2) AS rev, sum(CAST(qty AS DECIMAL(18,4))) AS units,
               round(sum(CAST(margin AS DECIMAL(18,4))), 2) AS margin FROM el GROUP BY 1),
lb AS (SELECT product_id, max(business_date) AS last_buy FROM valid_purchase_lines GROUP BY 1),
base AS (
  SELECT p.product_id, coalesce(f.stock, 0) AS stock, coalesce(c.last_cost, 0.0) AS unit_cost,
         coalesce(p.price_inc_tax, 0.0) AS price, w.rev, CAST(coalesce(w.units, 0) AS DOUBLE) AS units, w.margin,
         s.last_sale, lb.last_buy
  FROM dim_product p LEFT JOIN current_stock_flow f ON p.product_id = f.product_id
  LEFT JOIN last_purchase_cost c ON p.product_id = c.product_id LEFT JOIN win w ON p.product_id = w.product_id
  LEFT JOIN last_sale_date s ON p.product_id = s.product_id LEFT JOIN lb ON p.product_id = lb.product_id),
ranked AS (
  SELECT product_id, row_number() OVER (ORDER BY rev DESC, product_id) AS rank_rev,
         sum(rev) OVER (ORDER BY rev DESC, product_id ROWS UNBOUNDED PRECEDING) AS cum, sum(rev) OVER () AS tot
  FROM base WHERE rev > 0)
SELECT b.product_id, CAST(b.stock AS DOUBLE) AS stock, b.unit_cost, b.price,
       round(greatest(b.stock, 0.0) * b.unit_cost, 2) AS inventory_value, CAST(coalesce(b.rev, 0) AS DOUBLE) AS revenue_win,
       b.units AS units_win, CAST(coalesce(b.margin, 0) AS DOUBLE) AS margin_win,
       CASE WHEN b.rev > 0 THEN round(CAST(b.margin AS DOUBLE) / CAST(b.rev AS DOUBLE) * 100, 1) END AS margin_pct,
       round(b.units / 6, 2) AS velocity_month,
       CASE WHEN b.stock > 0 AND b.units > 0 THEN round(b.stock / (b.units / 180), 0) END AS days_of_stock,
       CASE WHEN b.stock > 0 AND b.units > 0 THEN round(b.units / 6 * 12 / b.stock, 2) END AS annual_turnover,
       CAST(date_diff('day', b.last_sale, {AS_OF}) AS INTEGER) AS days_since_sale,
       CAST(date_diff('day', b.last_buy, {AS_OF}) AS INTEGER) AS days_since_purchase,
       CAST(r.rank_rev AS INTEGER) AS rank_rev,
       coalesce(round(CAST(b.rev AS DOUBLE) / CAST(r.tot AS DOUBLE) * 100, 3), 0.0) AS pct_revenue,
       CASE WHEN r.rank_rev IS NULL THEN 'sin_venta' WHEN CAST(r.cum AS DOUBLE) / CAST(r.tot AS DOUBLE) <= 0.80 THEN 'A'
            WHEN CAST(r.cum AS DOUBLE) / CAST(r.tot AS DOUBLE) <= 0.95 THEN 'B' ELSE 'C' END AS abc
FROM base b LEFT JOIN ranked r ON b.product_id = r.product_id
