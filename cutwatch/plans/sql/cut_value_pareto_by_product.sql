-- Per branch, the month's products (report date 2026-03-17) by cut value with cumulative share and the 80 % core.
WITH t AS (
    SELECT branch_id, product_id, CAST(ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS DECIMAL(18, 2)) AS cut_value
    FROM cuts WHERE order_id IS NOT NULL AND ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-03-18' GROUP BY 1, 2
), s AS (
    SELECT t.* FROM t JOIN products p ON p.product_id = t.product_id JOIN stock s ON s.product_id = t.product_id AND s.branch_id = t.branch_id
), r AS (
    SELECT *, CAST(ROW_NUMBER() OVER w AS INTEGER) AS position, SUM(cut_value) OVER w AS cum,
           SUM(cut_value) OVER (PARTITION BY branch_id) AS total
    FROM s WINDOW w AS (PARTITION BY branch_id ORDER BY cut_value DESC, product_id ROWS UNBOUNDED PRECEDING)
)
SELECT branch_id, position, product_id, cut_value, CAST(cum AS DECIMAL(20, 2)) AS cum_value,
       CASE WHEN total > 0 THEN CAST(cum AS DOUBLE) * 100 / CAST(total AS DOUBLE) END AS cum_share_pct,
       COALESCE(CASE WHEN position = 1 THEN 0.0 WHEN total > 0 THEN CAST(cum - cut_value AS DOUBLE) * 100 / CAST(total AS DOUBLE) END < 80, false) AS in_core
FROM r
