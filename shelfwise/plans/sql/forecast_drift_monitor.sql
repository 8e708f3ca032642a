WITH d AS (SELECT product_id, business_date, CAST(sum(CAST(qty AS DECIMAL(18,4))) AS DOUBLE) AS demand
           FROM daily_sales_sku GROUP BY ALL),
f AS (SELECT product_id, business_date, demand AS a,
             CASE WHEN count(demand) OVER (w RANGE BETWEEN 372 PRECEDING AND 358 PRECEDING) > 0
                  THEN avg(demand) OVER (w RANGE BETWEEN 372 PRECEDING AND 358 PRECEDING)
                  ELSE coalesce(avg(demand) OVER (w2 ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 0) END AS p
      FROM (SELECT *, date_diff('day', DATE '1970-01-01', business_date) AS dn FROM d)
      WINDOW w AS (PARTITION BY product_id ORDER BY dn), w2 AS (PARTITION BY product_id ORDER BY business_date)),
wk AS (SELECT CAST(date_trunc('week', business_date) AS DATE) AS week_start,
              CASE WHEN sum(a) <> 0 THEN sum(abs(a - p)) / sum(a) END AS wape
       FROM f WHERE p IS NOT NULL AND business_date BETWEEN {AS_OF} - 55 AND {AS_OF} GROUP BY 1),
x AS (SELECT *, avg(wape) OVER (ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS prev4_mean FROM wk)
SELECT week_start, wape, prev4_mean, CASE WHEN prev4_mean <> 0 THEN wape / prev4_mean END AS ratio,
       CASE WHEN wape IS NULL OR prev4_mean IS NULL OR prev4_mean = 0 THEN 'UNKNOWN' WHEN wape / prev4_mean > 1.5 THEN 'HIGH'
            WHEN wape / prev4_mean > 1.3 THEN 'MEDIUM' ELSE 'OK' END AS level
FROM x
