WITH t AS (SELECT tenant FROM expenses GROUP BY 1 ORDER BY count(*) DESC, tenant LIMIT 1),
e AS (SELECT * FROM expenses WHERE tenant = (SELECT tenant FROM t)),
mm AS (SELECT max(month) AS latest, (SELECT max(month) FROM e WHERE month < (SELECT max(month) FROM e)) AS second FROM e),
src AS (SELECT category, trim(description, {T}) AS description, amount, min(expense_id) AS source_expense_id
        FROM e WHERE month = (SELECT second FROM mm) GROUP BY 1, 2, 3),
dst AS (SELECT DISTINCT category, trim(description, {T}) AS description, amount FROM e WHERE month = (SELECT latest FROM mm))
SELECT source_expense_id, category, description, amount, (SELECT latest FROM mm) AS month
FROM src WHERE NOT EXISTS (SELECT 1 FROM dst WHERE dst.category IS NOT DISTINCT FROM src.category
                           AND dst.description IS NOT DISTINCT FROM src.description AND dst.amount IS NOT DISTINCT FROM src.amount)
