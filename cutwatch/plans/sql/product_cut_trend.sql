-- Per branch and product, monthly cut value from 2025-01 to 2026-06 and the change from the month before.
WITH m AS (
    SELECT year(ts) * 12 + month(ts) AS mi, branch_id, product_id,
           CAST(ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS DECIMAL(18, 2)) AS cut_value
    FROM cuts WHERE branch_id IS NOT NULL AND ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-07-01' GROUP BY 1, 2, 3
), j AS (
    SELECT m.*, COALESCE(p.cut_value, 0) AS prev_value FROM m
    LEFT JOIN m p ON p.mi = m.mi - 1 AND p.branch_id = m.branch_id AND p.product_id = m.product_id
)
SELECT printf('%04d-%02d', (mi - 1) // 12, (mi - 1) % 12 + 1) AS month, branch_id, product_id, cut_value,
       CAST(prev_value AS DECIMAL(18, 2)) AS prev_value, CAST(cut_value - prev_value AS DECIMAL(19, 2)) AS change,
       CASE WHEN prev_value <> 0 THEN CAST(cut_value - prev_value AS DOUBLE) * 100 / CAST(prev_value AS DOUBLE) END AS change_pct
FROM j
