WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant, idempotency_key ORDER BY created_at, action_id) AS rn
                          FROM app_actions) WHERE rn = 1
           AND created_at >= CAST({AS_OF} - 89 AS TIMESTAMP) AND created_at < CAST({AS_OF} + 1 AS TIMESTAMP))
SELECT action_id, tenant, user_id, action_type, product_id, created_at, total FROM (
  SELECT *, count(*) OVER () AS total, row_number() OVER (ORDER BY created_at DESC, action_id DESC) AS pos FROM a)
WHERE pos <= 50
