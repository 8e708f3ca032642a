WITH m AS (
  SELECT CAST(date_trunc('month', business_date) AS DATE) AS month,
         round(sum(CAST(line_total AS DECIMAL(18,4))), 2) AS rev,
         round(sum(CAST(coalesce(unit_cost, 0.0) * qty AS DECIMAL(18,4))), 2) AS cost,
         count(DISTINCT (doc_id, doc_class)) AS docs, CAST(round(sum(CAST(qty AS DECIMAL(18,4))), 2) AS DOUBLE) AS units
  FROM valid_lines GROUP BY 1),
t AS (SELECT m.*, ly.rev AS ly, m.month < CAST(date_trunc('month', {AS_OF}) AS DATE) AS complete
      FROM m LEFT JOIN m ly ON ly.month = m.month - INTERVAL 12 MONTH)
SELECT month, CAST(rev AS DOUBLE) AS revenue, CAST(cost AS DOUBLE) AS cost, CAST(rev - cost AS DOUBLE) AS margin, docs, units,
       CASE WHEN ly <> 0 THEN round(CAST(rev - ly AS DOUBLE) / CAST(ly AS DOUBLE) * 100, 1) END AS yoy_pct, complete,
       coalesce(month = (SELECT month FROM t WHERE complete ORDER BY rev DESC, month LIMIT 1), false) AS best,
       coalesce(month = (SELECT month FROM t WHERE complete ORDER BY rev ASC, month LIMIT 1), false) AS worst
FROM t
