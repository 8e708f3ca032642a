SELECT count(*) AS total,
       count(*) FILTER (WHERE date_diff('day', last_sale, {AS_OF}) <= 30) AS active,
       count(*) FILTER (WHERE date_diff('day', last_sale, {AS_OF}) BETWEEN 31 AND 90) AS slow,
       count(*) FILTER (WHERE date_diff('day', last_sale, {AS_OF}) > 90) AS dormant,
       count(*) FILTER (WHERE last_sale IS NULL) AS never,
       CASE WHEN count(*) > 0 THEN round(count(*) FILTER (WHERE date_diff('day', last_sale, {AS_OF}) <= 30) / count(*) * 100, 1) END AS health_pct
FROM dim_product p LEFT JOIN last_sale_date s ON p.product_id = s.product_id
