SELECT cohort_month, customers, CAST(rev AS DOUBLE) AS revenue, CAST(round(rev / customers, 2) AS DOUBLE) AS ltv,
       active_now, CASE WHEN cohort_month = CAST(date_trunc('month', {AS_OF}) AS DATE) THEN customers ELSE 0 END AS new_now,
       active_now - CASE WHEN cohort_month = CAST(date_trunc('month', {AS_OF}) AS DATE) THEN customers ELSE 0 END AS recurring_now
FROM (SELECT cohort_month, count(DISTINCT customer_id) AS customers,
             round(sum(CAST(revenue AS DECIMAL(18,2))), 2) AS rev,
             count(DISTINCT CASE WHEN month = CAST(date_trunc('month', {AS_OF}) AS DATE) THEN customer_id END) AS active_now
      FROM (SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month, rev AS revenue
            FROM (SELECT customer_id, CAST(date_trunc('month', business_date) AS DATE) AS month,
                         round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS rev
                  FROM valid_headers WHERE customer_id IS NOT NULL GROUP BY ALL))
      GROUP BY 1)
