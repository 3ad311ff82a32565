-- Quantity, value, lines and distinct orders per branch and product in February 2026, from every cut line.
SELECT branch_id, product_id, CAST(SUM(qty) AS DECIMAL(24, 3)) AS cut_qty,
       CAST(ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS DECIMAL(18, 2)) AS cut_value,
       COUNT(*) AS lines, COUNT(DISTINCT order_id) AS order_count
FROM cuts WHERE ts >= TIMESTAMP '2026-02-01' AND ts < TIMESTAMP '2026-03-01'
GROUP BY branch_id, product_id
