WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, idempotency_key ORDER BY created_at, action_id) AS rn
                          FROM app_actions) WHERE rn = 1),
p AS (SELECT action_type, try(json_extract_string(payload, '$.product_id')) AS pid,
             try(CAST(json_extract(payload, '$.qty') AS BIGINT)) AS q, try(json(payload)) IS NOT NULL AS ok FROM a)
SELECT action_type, CASE WHEN ok THEN pid END AS product_id, count(*) AS actions,
       CASE WHEN CASE WHEN ok THEN pid END IS NOT NULL THEN sum(q) END AS qty
FROM p GROUP BY 1, 2
