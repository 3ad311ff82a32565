-- One row per product with its month cut value per branch, for report date 2026-03-17.
WITH t AS (
    SELECT branch_id, product_id, CAST(ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS DECIMAL(18, 2)) AS cut_value
    FROM cuts WHERE order_id IS NOT NULL AND ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-03-18' GROUP BY 1, 2
), s AS (
    SELECT t.* FROM t JOIN products p ON p.product_id = t.product_id JOIN stock s ON s.product_id = t.product_id AND s.branch_id = t.branch_id
)
SELECT product_id,
       SUM(cut_value) FILTER (WHERE branch_id = '1') AS value_b1, SUM(cut_value) FILTER (WHERE branch_id = '2') AS value_b2,
       SUM(cut_value) FILTER (WHERE branch_id = '3') AS value_b3, SUM(cut_value) FILTER (WHERE branch_id = '4') AS value_b4,
       SUM(cut_value) FILTER (WHERE branch_id = '5') AS value_b5, SUM(cut_value) FILTER (WHERE branch_id = '10') AS value_b10,
       CAST(SUM(cut_value) AS DECIMAL(20, 2)) AS total_value, COUNT(*) AS branches
FROM s GROUP BY product_id
