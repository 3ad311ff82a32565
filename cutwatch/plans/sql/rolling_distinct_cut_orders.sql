-- Different orders cut in the trailing 7 and 30 days, per branch and overall, counted anew for each day.
WITH p AS (
    SELECT CAST(x AS DATE) AS day FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(x)
), c AS (
    SELECT DISTINCT CAST(ts AS DATE) AS d, branch_id, order_id FROM cuts WHERE branch_id IS NOT NULL
), b AS (
    SELECT * FROM c UNION ALL SELECT d, 'TOTAL', order_id FROM c
)
SELECT p.day, b.branch_id, COUNT(DISTINCT b.order_id) FILTER (WHERE b.d > p.day - 7) AS orders_7d, COUNT(DISTINCT b.order_id) AS orders_30d
FROM p JOIN b ON b.d <= p.day AND b.d > p.day - 30
GROUP BY ALL
