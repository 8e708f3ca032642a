WITH cm AS (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month, docs, rev
            FROM (SELECT customer_id, CAST(date_trunc('month', business_date) AS DATE) AS month, count(*) AS docs,
                         round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS rev
                  FROM valid_headers WHERE customer_id IS NOT NULL GROUP BY ALL)),
per AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS ms, count(DISTINCT customer_id) AS customers,
               sum(rev) AS r, sum(docs) AS d FROM cm GROUP BY 1, 2),
size AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM cm GROUP BY 1),
grid AS (SELECT cohort_month, size, unnest(range(0, greatest(date_diff('month', cohort_month, CAST(date_trunc('month', {AS_OF}) AS DATE)), 0) + 1)) AS ms
         FROM size)
SELECT g.cohort_month, CAST(g.ms AS INTEGER) AS months_since, coalesce(p.customers, 0) AS customers,
       CAST(round(p.r / p.d, 2) AS DOUBLE) AS avg_ticket, round(coalesce(p.customers, 0) / g.size * 100, 1) AS retention_pct,
       g.size < 5 AS small_sample
FROM grid g LEFT JOIN per p ON g.cohort_month = p.cohort_month AND g.ms = p.ms
