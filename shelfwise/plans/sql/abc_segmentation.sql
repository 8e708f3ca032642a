SELECT abc, month, count(*) AS skus, CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       round(CAST(sum(CAST(revenue AS DECIMAL(18,2))) AS DOUBLE) / CAST(sum(sum(CAST(revenue AS DECIMAL(18,2)))) OVER () AS DOUBLE) * 100, 2) AS share_pct
FROM latest_abc GROUP BY abc, month
