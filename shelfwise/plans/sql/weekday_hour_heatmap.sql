WITH h AS (
  SELECT isodow(doc_ts) AS dow, hour(doc_ts) AS hour, count(*) AS n, sum(CAST(doc_total AS DECIMAL(18,4))) AS rev
  FROM valid_headers WHERE business_date BETWEEN {AS_OF} - 89 AND {AS_OF} GROUP BY ALL),
g AS (SELECT CAST(r.range // 24 + 1 AS INTEGER) AS dow, CAST(r.range % 24 AS INTEGER) AS hour,
             coalesce(h.n, 0) AS docs, CAST(round(coalesce(h.rev, 0), 2) AS DOUBLE) AS revenue
      FROM range(168) r LEFT JOIN h ON r.range // 24 + 1 = h.dow AND r.range % 24 = h.hour)
SELECT *, coalesce(dow * 100 + hour = (SELECT dow * 100 + hour FROM g WHERE docs > 0 ORDER BY docs DESC, dow, hour LIMIT 1), false) AS is_max
FROM g
