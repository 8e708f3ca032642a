WITH c AS (SELECT max(business_date) AS cutoff FROM valid_headers WHERE business_date <= {AS_OF}),
p AS (SELECT period, CAST(date_trunc('month', cutoff) - to_months(back) AS DATE) AS ws, cutoff
      FROM c, (VALUES ('current', 0), ('prev_month', 1), ('prev_year', 12), ('prev_2_years', 24)) v(period, back)
      WHERE cutoff IS NOT NULL),
w AS (SELECT period, ws AS window_start, CAST(ws + CAST(least(day(cutoff), day(last_day(ws))) - 1 AS INTEGER) AS DATE) AS window_end, ws FROM p)
SELECT period, window_start, window_end,
       CAST(round(coalesce(sum(CASE WHEN h.business_date <= window_end THEN CAST(h.doc_total AS DECIMAL(18,4)) END), 0), 2) AS DOUBLE) AS revenue,
       count(CASE WHEN h.business_date <= window_end THEN 1 END) AS docs,
       CAST(round(coalesce(sum(CAST(h.doc_total AS DECIMAL(18,4))), 0), 2) AS DOUBLE) AS full_month_revenue
FROM w LEFT JOIN valid_headers h ON h.business_date BETWEEN w.ws AND last_day(w.ws)
GROUP BY period, window_start, window_end
