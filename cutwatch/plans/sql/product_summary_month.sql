-- The month's product summary for report date 2026-03-17; available is on hand less blocked and damaged.
WITH t AS (
    SELECT branch_id, product_id, SUM(qty) AS cut_qty,
           CAST(ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS DECIMAL(18, 2)) AS cut_value,
           COUNT(DISTINCT order_id) AS order_count
    FROM cuts WHERE ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-03-18' AND order_id IS NOT NULL GROUP BY branch_id, product_id
)
SELECT t.branch_id, t.product_id, p.description, CAST(t.cut_qty AS DECIMAL(24, 3)) AS cut_qty, t.cut_value, t.order_count,
       CAST(s.on_hand - COALESCE(s.blocked, 0) - COALESCE(s.damaged, 0) AS DECIMAL(14, 3)) AS available,
       s.on_hand, s.blocked, s.damaged
FROM t JOIN products p ON p.product_id = t.product_id
       JOIN stock s ON s.product_id = t.product_id AND s.branch_id = t.branch_id
