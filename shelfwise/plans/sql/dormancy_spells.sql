WITH d AS (SELECT p.product_id, CAST(g.d AS DATE) AS d,
                  (SELECT max(business_date) FROM valid_lines v WHERE v.product_id = p.product_id AND v.business_date <= g.d) AS last_sale
           FROM (SELECT DISTINCT product_id FROM valid_lines) p
           CROSS JOIN (SELECT unnest(generate_series(DATE '2020-01-01', {AS_OF}, INTERVAL 1 DAY)) AS d) g)
SELECT product_id, min(d) AS dormant_from, last_sale,
       (SELECT min(business_date) FROM valid_lines v WHERE v.product_id = s.product_id AND v.business_date > s.last_sale) AS resumed_on,
       CAST(count(*) AS INTEGER) AS dormant_days
FROM d s WHERE date_diff('day', last_sale, d) > 90 GROUP BY product_id, last_sale
