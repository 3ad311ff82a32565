-- Products cut yesterday (report date 2026-03-17) although free stock now exceeds the quantity cut.
WITH t AS (
    SELECT branch_id, product_id, SUM(qty) AS cut_qty, CAST(ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS DECIMAL(18, 2)) AS cut_value,
           COUNT(DISTINCT order_id) AS order_count
    FROM cuts WHERE order_id IS NOT NULL AND ts >= TIMESTAMP '2026-03-16' AND ts < TIMESTAMP '2026-03-17' GROUP BY 1, 2
)
SELECT t.branch_id, t.product_id, p.description, CAST(t.cut_qty AS DECIMAL(24, 3)) AS cut_qty, t.cut_value, t.order_count, s.on_hand,
       CAST(s.on_hand - COALESCE(s.blocked, 0) - COALESCE(s.damaged, 0) AS DECIMAL(16, 3)) AS free_qty
FROM t JOIN products p ON p.product_id = t.product_id JOIN stock s ON s.product_id = t.product_id AND s.branch_id = t.branch_id
WHERE s.on_hand - COALESCE(s.blocked, 0) - COALESCE(s.damaged, 0) > t.cut_qty
