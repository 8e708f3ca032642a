SELECT l.doc_id, l.doc_class, l.product_id, l.item,
       CASE WHEN l.unit_cost IS NOT NULL AND l.unit_cost <> 0 THEN l.unit_cost
            WHEN c.last_cost IS NOT NULL THEN c.last_cost ELSE 0.0 END AS effective_cost,
       CASE WHEN l.unit_cost IS NOT NULL AND l.unit_cost <> 0 THEN 'line'
            WHEN c.last_cost IS NOT NULL THEN 'last_purchase' ELSE 'none' END AS cost_source,
       CAST(round(CAST(l.line_total AS DECIMAL(18,4)) - CAST((CASE WHEN l.unit_cost IS NOT NULL AND l.unit_cost <> 0
            THEN l.unit_cost WHEN c.last_cost IS NOT NULL THEN c.last_cost ELSE 0.0 END) * l.qty AS DECIMAL(18,4)), 2) AS DOUBLE) AS margin
FROM valid_lines l LEFT JOIN last_purchase_cost c ON l.product_id = c.product_id
