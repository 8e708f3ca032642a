SELECT customer_id, month, cohort_month,
       CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since_cohort, docs,
       CAST(rev AS DOUBLE) AS revenue, CAST(round(rev / docs, 2) AS DOUBLE) AS avg_ticket,
       true AS bought_this_month, month = cohort_month AS bought_in_cohort_month, docs >= 2 AS active
FROM (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month
      FROM (SELECT customer_id, CAST(date_trunc('month', business_date) AS DATE) AS month, count(*) AS docs,
                   round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS rev
            FROM valid_headers WHERE customer_id IS NOT NULL GROUP BY ALL))
