SELECT count(*) AS total_docs, count(*) FILTER (WHERE seller_id IS NULL) AS blank_docs,
       CASE WHEN count(*) > 0 THEN round(count(*) FILTER (WHERE seller_id IS NULL) / count(*) * 100, 2) END AS blank_pct,
       round(count(*) FILTER (WHERE seller_id IS NULL) / count(*) * 100, 2) < 50 AS available
FROM valid_headers
