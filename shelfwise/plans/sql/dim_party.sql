SELECT party_id, party_type, name_hash, city, created_date, {AS_OF} AS snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY party_id ORDER BY created_date DESC NULLS LAST,
                               last_name DESC NULLS LAST) AS rn
  FROM (SELECT nullif(trim(party_id, {T}), '') AS party_id, upper(trim(party_type, {T})) AS party_type,
               sha256(trim(coalesce(first_name, '') || ' ' || coalesce(last_name, ''), {T})) AS name_hash,
               trim(city, {T}) AS city, created_date, last_name
        FROM parties)
  WHERE party_id IS NOT NULL) WHERE rn = 1
