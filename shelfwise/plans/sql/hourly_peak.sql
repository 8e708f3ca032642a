WITH h AS (
  SELECT hour(doc_ts) AS hour, count(*) AS n, round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS rev
  FROM valid_headers WHERE business_date BETWEEN {AS_OF} - 89 AND {AS_OF} GROUP BY 1),
g AS (SELECT CAST(r.range AS INTEGER) AS hour, coalesce(h.n, 0) AS docs, coalesce(h.rev, 0) AS rev
      FROM range(24) r LEFT JOIN h ON r.range = h.hour)
SELECT hour, docs, CAST(rev AS DOUBLE) AS revenue,
       CASE WHEN docs > 0 THEN CAST(round(rev / docs, 2) AS DOUBLE) ELSE 0.0 END AS avg_ticket,
       coalesce(hour = (SELECT hour FROM g WHERE docs > 0 ORDER BY docs DESC, hour LIMIT 1), false) AS peak_docs,
       coalesce(hour = (SELECT hour FROM g WHERE rev > 0 ORDER BY rev DESC, hour LIMIT 1), false) AS peak_value
FROM g
