SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS row_count, min(created_at) AS first_at,
       max(created_at) AS last_at
FROM app_actions GROUP BY 1
