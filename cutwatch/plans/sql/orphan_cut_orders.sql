-- Cut orders with no order header for the cut's branch.
WITH pairs AS (
    SELECT order_id, branch_id, COUNT(*) AS lines,
           CAST(ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS DECIMAL(18, 2)) AS cut_value,
           MIN(ts) AS first_ts, MAX(ts) AS last_ts
    FROM cuts WHERE order_id IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2
)
SELECT p.order_id, p.branch_id, p.order_id IN (SELECT order_id FROM order_headers) AS other_branch,
       p.lines, p.cut_value, p.first_ts, p.last_ts
FROM pairs p
WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = p.order_id AND h.branch_id = p.branch_id)
