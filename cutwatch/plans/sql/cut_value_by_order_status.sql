-- The month's detail lines per branch and order status, for report date 2026-03-17.
SELECT c.branch_id, h.status, COUNT(*) AS lines, COUNT(DISTINCT c.order_id) AS orders,
       CAST(COALESCE(SUM(ROUND(c.qty * c.unit_price, 2)), 0) AS DECIMAL(20, 2)) AS cut_value
FROM cuts c
JOIN products p ON p.product_id = c.product_id
JOIN stock s ON s.product_id = c.product_id AND s.branch_id = c.branch_id
LEFT JOIN order_headers h ON h.order_id = c.order_id AND h.branch_id = c.branch_id
WHERE c.order_id IS NOT NULL AND c.ts >= TIMESTAMP '2026-03-01' AND c.ts < TIMESTAMP '2026-03-18'
GROUP BY 1, 2
