-- Cleansed tables and shared marts as DuckDB CTEs over the raw tables.
-- {T} stands for the trimmed characters (space, tab, CR, LF), {AS_OF} for the
-- business date. Every query file is evaluated below these definitions.
h_trim AS (
  SELECT nullif(trim(doc_id, {T}), '') AS doc_id, nullif(trim(doc_class, {T}), '') AS doc_class, doc_ts,
         nullif(trim(customer_id, {T}), '') AS customer_id, nullif(trim(seller_id, {T}), '') AS seller_id,
         nullif(trim(payment_id, {T}), '') AS payment_id, payment_days, doc_total,
         upper(nullif(trim(status, {T}), '')) AS status, ingest_date
  FROM invoice_headers),
h_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id, doc_class ORDER BY ingest_date DESC NULLS LAST,
      doc_total DESC NULLS LAST, status DESC NULLS LAST, doc_ts DESC NULLS LAST, customer_id DESC NULLS LAST,
      seller_id DESC NULLS LAST, payment_id DESC NULLS LAST, payment_days DESC NULLS LAST) AS rn
    FROM h_trim WHERE doc_id IS NOT NULL) WHERE rn = 1),
clean_sales_headers AS (
  SELECT doc_id, doc_class, doc_ts, CAST(doc_ts AS DATE) AS business_date, customer_id, seller_id, payment_id,
         payment_days, doc_total, status
  FROM h_latest
  WHERE status IN ('A', 'B') AND CAST(doc_ts AS DATE) BETWEEN DATE '2020-01-01' AND {AS_OF}),
l_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id, doc_class, product_id, item ORDER BY ingest_date DESC NULLS LAST,
      line_total DESC NULLS LAST, qty DESC NULLS LAST, unit_price DESC NULLS LAST, discount_amt DESC NULLS LAST,
      unit_cost DESC NULLS LAST, warehouse_id DESC NULLS LAST) AS rn
    FROM (SELECT nullif(trim(doc_id, {T}), '') AS doc_id, nullif(trim(doc_class, {T}), '') AS doc_class,
                 nullif(trim(product_id, {T}), '') AS product_id, item, qty, unit_price, discount_amt, line_total,
                 unit_cost, nullif(trim(warehouse_id, {T}), '') AS warehouse_id, ingest_date
          FROM invoice_lines)
    WHERE doc_id IS NOT NULL AND product_id IS NOT NULL) WHERE rn = 1),
clean_sales_lines AS (
  SELECT l.doc_id, l.doc_class, l.product_id, l.item, h.business_date, h.status, l.qty, l.unit_price,
         l.discount_amt, l.line_total, l.unit_cost, l.warehouse_id
  FROM l_latest l JOIN clean_sales_headers h ON l.doc_id = h.doc_id AND l.doc_class = h.doc_class),
valid_headers AS (SELECT * FROM clean_sales_headers WHERE status = 'B'),
valid_lines AS (SELECT * FROM clean_sales_lines WHERE status = 'B'),
pd_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id, doc_class ORDER BY ingest_date DESC NULLS LAST,
      doc_total DESC NULLS LAST, status DESC NULLS LAST, doc_ts DESC NULLS LAST, supplier_id DESC NULLS LAST,
      payment_id DESC NULLS LAST) AS rn
    FROM (SELECT nullif(trim(doc_id, {T}), '') AS doc_id, nullif(trim(doc_class, {T}), '') AS doc_class, doc_ts,
                 nullif(trim(supplier_id, {T}), '') AS supplier_id, nullif(trim(payment_id, {T}), '') AS payment_id,
                 doc_total, upper(nullif(trim(status, {T}), '')) AS status, ingest_date
          FROM purchase_docs)
    WHERE doc_id IS NOT NULL) WHERE rn = 1),
clean_purchase_docs AS (
  SELECT doc_id, doc_class, doc_ts, CAST(doc_ts AS DATE) AS business_date, supplier_id, payment_id, doc_total, status
  FROM pd_latest
  WHERE status IN ('A', 'B') AND CAST(doc_ts AS DATE) BETWEEN DATE '2020-01-01' AND {AS_OF}),
pl_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id, doc_class, product_id, item ORDER BY ingest_date DESC NULLS LAST,
      line_total DESC NULLS LAST, qty DESC NULLS LAST, unit_cost DESC NULLS LAST) AS rn
    FROM (SELECT nullif(trim(doc_id, {T}), '') AS doc_id, nullif(trim(doc_class, {T}), '') AS doc_class,
                 nullif(trim(product_id, {T}), '') AS product_id, item, qty, unit_cost, line_total, ingest_date
          FROM purchase_lines)
    WHERE doc_id IS NOT NULL AND product_id IS NOT NULL) WHERE rn = 1),
clean_purchase_lines AS (
  SELECT l.doc_id, l.doc_class, l.product_id, l.item, d.business_date, d.status, d.supplier_id, l.qty,
         l.unit_cost, l.line_total
  FROM pl_latest l JOIN clean_purchase_docs d ON l.doc_id = d.doc_id AND l.doc_class = d.doc_class),
valid_purchase_lines AS (SELECT * FROM clean_purchase_lines WHERE status = 'B'),
valid_purchase_docs AS (SELECT * FROM clean_purchase_docs WHERE status = 'B'),
clean_stock_moves AS (
  SELECT move_id, product_id, warehouse_id, business_date, doc_name, qty, balance_after, cost_value FROM (
    SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY ingest_date DESC NULLS LAST, qty DESC NULLS LAST,
      product_id DESC NULLS LAST, warehouse_id DESC NULLS LAST, business_date DESC NULLS LAST,
      doc_name DESC NULLS LAST, balance_after DESC NULLS LAST, cost_value DESC NULLS LAST) AS rn
    FROM (SELECT move_id, nullif(trim(product_id, {T}), '') AS product_id,
                 nullif(trim(warehouse_id, {T}), '') AS warehouse_id, move_date AS business_date, doc_name, qty,
                 balance_after, cost_value, ingest_date
          FROM stock_moves)
    WHERE move_id IS NOT NULL AND product_id IS NOT NULL
      AND business_date BETWEEN DATE '2020-01-01' AND {AS_OF}) WHERE rn = 1),
dim_product AS (
  SELECT product_id, product_name, category_id, line_id, unit, unit_cost, last_cost, price_inc_tax, supplier_id,
         active, embedding, {AS_OF} AS snapshot_date, created_date FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY price_inc_tax DESC NULLS LAST,
                                 raw_id DESC NULLS LAST) AS rn
    FROM (SELECT nullif(trim(product_id, {T}), '') AS product_id, product_id AS raw_id,
                 trim(product_name, {T}) AS product_name, trim(category_id, {T}) AS category_id,
                 trim(line_id, {T}) AS line_id,
                 CASE WHEN nullif(upper(trim(pack, {T})), '') IS NULL THEN 'u'
                      WHEN upper(trim(pack, {T})) IN ('UNIDAD', 'UND', 'U') THEN 'u'
                      WHEN upper(trim(pack, {T})) IN ('GRAMO', 'GRAMOS', 'G') THEN 'g'
                      WHEN upper(trim(pack, {T})) IN ('KILO', 'KILOS', 'KG') THEN 'kg'
                      WHEN upper(trim(pack, {T})) IN ('LITRO', 'LITROS') THEN 'L'
                      WHEN upper(trim(pack, {T})) = 'ML' THEN 'ml'
                      WHEN upper(trim(pack, {T})) = 'CAJA' THEN 'ca'
                      WHEN upper(trim(pack, {T})) = 'PAQUETE' THEN 'paq'
                      WHEN upper(trim(pack, {T})) = 'DOCENA' THEN 'doc'
                      ELSE lower(substring(upper(trim(pack, {T})), 1, 3)) END AS unit,
                 unit_cost, last_cost, price_inc_tax, trim(supplier_id, {T}) AS supplier_id,
                 coalesce(upper(trim(active, {T})) = 'S', false) AS active, embedding, created_date
          FROM products)
    WHERE product_id IS NOT NULL) WHERE rn = 1),
dim_warehouse AS (
  SELECT w.warehouse_id,
         coalesce(w.warehouse_name,
                  CASE WHEN w.warehouse_id = d.warehouse_id THEN w.warehouse_name END,
                  'Bodega ' || w.warehouse_id) AS warehouse_name,
         w.is_default, w.warehouse_id = d.warehouse_id AS is_resolved_default
  FROM (SELECT nullif(trim(warehouse_id, {T}), '') AS warehouse_id,
               nullif(trim(warehouse_name, {T}), '') AS warehouse_name,
               coalesce(is_default, false) AS is_default, updated_at FROM warehouses) w,
       (SELECT nullif(trim(warehouse_id, {T}), '') AS warehouse_id FROM warehouses WHERE is_default
        ORDER BY updated_at DESC NULLS LAST, 1 LIMIT 1) d
  WHERE w.warehouse_id IS NOT NULL),
daily_sales_sku AS (
  SELECT a.business_date, a.product_id, a.warehouse_id, coalesce(p.product_name, 'SIN NOMBRE') AS product_name,
         coalesce(w.warehouse_name, 'SIN NOMBRE') AS warehouse_name, a.qty, a.revenue, a.docs
  FROM (SELECT business_date, product_id, warehouse_id,
               CAST(round(coalesce(sum(CAST(qty AS DECIMAL(18,4))), 0), 2) AS DOUBLE) AS qty,
               CAST(round(coalesce(sum(CAST(unit_price * qty - coalesce(discount_amt, 0) AS DECIMAL(18,4))), 0), 2) AS DOUBLE) AS revenue,
               count(DISTINCT (doc_id, doc_class)) AS docs
        FROM valid_lines GROUP BY ALL) a
  LEFT JOIN dim_product p ON a.product_id = p.product_id
  LEFT JOIN dim_warehouse w ON a.warehouse_id = w.warehouse_id),
current_stock_latest AS (
  SELECT product_id, warehouse_id, balance_after AS stock, cost_value AS unit_cost, business_date AS last_move_date
  FROM (SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
                                     ORDER BY business_date DESC, move_id DESC) AS rn
        FROM clean_stock_moves) WHERE rn = 1),
current_stock_flow AS (
  SELECT p.product_id, (SELECT warehouse_id FROM dim_warehouse WHERE is_resolved_default) AS warehouse_id,
         CAST(coalesce(b.q, 0) AS DOUBLE) AS purchased, CAST(coalesce(s.q, 0) AS DOUBLE) AS sold,
         CAST(round(coalesce(b.q, 0) - coalesce(s.q, 0), 2) AS DOUBLE) AS stock
  FROM dim_product p
  LEFT JOIN (SELECT product_id, sum(CAST(qty AS DECIMAL(18,4))) AS q FROM valid_purchase_lines GROUP BY 1) b
         ON p.product_id = b.product_id
  LEFT JOIN (SELECT product_id, sum(CAST(qty AS DECIMAL(18,4))) AS q FROM valid_lines GROUP BY 1) s
         ON p.product_id = s.product_id),
abc_monthly AS (
  SELECT month, product_id, CAST(rev AS DOUBLE) AS revenue, CAST(rank_rev AS INTEGER) AS rank_rev,
         CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) AS cum_pct,
         CASE WHEN CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) <= 0.80 THEN 'A'
              WHEN CAST(cum AS DOUBLE) / CAST(tot AS DOUBLE) <= 0.95 THEN 'B' ELSE 'C' END AS abc
  FROM (SELECT *, row_number() OVER w AS rank_rev, sum(rev) OVER (w ROWS UNBOUNDED PRECEDING) AS cum,
               sum(rev) OVER (PARTITION BY month) AS tot
        FROM (SELECT CAST(date_trunc('month', business_date) AS DATE) AS month, product_id,
                     round(sum(CAST(unit_price * qty - coalesce(discount_amt, 0) AS DECIMAL(18,4))), 2) AS rev
              FROM valid_lines GROUP BY ALL) WHERE rev > 0
        WINDOW w AS (PARTITION BY month ORDER BY rev DESC, product_id))),
latest_abc AS (
  SELECT product_id, abc, month, revenue FROM abc_monthly
  WHERE month = (SELECT max(month) FROM abc_monthly WHERE month <= {AS_OF})),
last_purchase_cost AS (
  SELECT product_id, unit_cost AS last_cost, business_date AS last_cost_date FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY business_date DESC, doc_id DESC,
                                 doc_class DESC, item DESC) AS rn
    FROM valid_purchase_lines WHERE unit_cost > 0) WHERE rn = 1),
last_sale_date AS (SELECT product_id, max(business_date) AS last_sale FROM valid_lines GROUP BY 1)
