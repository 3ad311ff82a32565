-- Every cut line of the report month for report date 2026-03-17 with its order and sales context.
SELECT c.ts, strftime(c.ts, '%d/%m/%Y') AS date_text, c.branch_id, c.order_id, h.status,
       upper(COALESCE(CAST(h.supervisor_id AS VARCHAR), '') || ' - ' || COALESCE(sp.name, '')) AS supervisor,
       COALESCE(CAST(h.rep_id AS VARCHAR), '') || ' - ' || COALESCE(rp.name, '') AS rep,
       c.product_id, p.description, c.qty AS cut_qty,
       CAST(ROUND(c.qty * c.unit_price, 2) AS DECIMAL(18, 2)) AS cut_value
FROM cuts c
JOIN products p ON p.product_id = c.product_id
JOIN stock s ON s.product_id = c.product_id AND s.branch_id = c.branch_id
LEFT JOIN order_headers h ON h.order_id = c.order_id AND h.branch_id = c.branch_id
LEFT JOIN supervisors sp ON sp.supervisor_id = h.supervisor_id
LEFT JOIN reps rp ON rp.rep_id = h.rep_id
WHERE c.order_id IS NOT NULL AND c.ts >= TIMESTAMP '2026-03-01' AND c.ts < TIMESTAMP '2026-03-18'
