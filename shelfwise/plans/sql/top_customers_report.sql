SELECT CAST(rank AS INTEGER) AS rank, c.customer_id, p.name_hash, CAST(rev AS DOUBLE) AS revenue, docs FROM (
  SELECT customer_id, round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) AS rev, count(*) AS docs,
         row_number() OVER (ORDER BY round(sum(CAST(doc_total AS DECIMAL(18,4))), 2) DESC, customer_id) AS rank
  FROM valid_headers WHERE customer_id IS NOT NULL GROUP BY 1) c
LEFT JOIN (SELECT party_id, sha256(trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), {T})) AS name_hash,
                  row_number() OVER (PARTITION BY nullif(trim(party_id, {T}), '')
                                     ORDER BY created_date DESC NULLS LAST, last_name DESC NULLS LAST) AS rn,
                  nullif(trim(party_id, {T}), '') AS pid
           FROM parties) p ON p.pid = c.customer_id AND p.rn = 1
WHERE rank <= 5
