-- Per cut order: lines, products, branches, days, value and the status of its main branch's header.
WITH prof AS (
    SELECT order_id, COUNT(*) AS lines, COUNT(DISTINCT product_id) AS products, COUNT(DISTINCT branch_id) AS branches,
           COUNT(DISTINCT CAST(ts AS DATE)) AS days,
           CAST(ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS DECIMAL(18, 2)) AS cut_value, MIN(ts) AS first_ts, MAX(ts) AS last_ts
    FROM cuts WHERE order_id IS NOT NULL GROUP BY 1
), pb AS (
    SELECT order_id, branch_id, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY COUNT(*) DESC, branch_id) AS rn
    FROM cuts WHERE order_id IS NOT NULL AND branch_id IS NOT NULL GROUP BY 1, 2
)
SELECT prof.*, h.status
FROM prof LEFT JOIN pb ON pb.order_id = prof.order_id AND pb.rn = 1
LEFT JOIN order_headers h ON h.order_id = pb.order_id AND h.branch_id = pb.branch_id
