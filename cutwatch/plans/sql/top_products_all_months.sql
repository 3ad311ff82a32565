-- For every month from 2025-01 to 2026-06 and branch, the five products with the highest cut value.
WITH t AS (
    SELECT strftime(ts, '%Y-%m') AS month, branch_id, product_id, SUM(qty) AS units,
           CAST(ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS DECIMAL(18, 2)) AS value, COUNT(DISTINCT order_id) AS orders
    FROM cuts WHERE order_id IS NOT NULL AND ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-07-01' GROUP BY 1, 2, 3
), s AS (
    SELECT t.*, p.description FROM t JOIN products p ON p.product_id = t.product_id
    JOIN stock s ON s.product_id = t.product_id AND s.branch_id = t.branch_id WHERE p.description IS NOT NULL
), r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month, branch_id ORDER BY value DESC, product_id) AS rank FROM s)
SELECT month, branch_id, CAST(rank AS INTEGER) AS rank, product_id, description, CAST(units AS DECIMAL(24, 3)) AS units, orders, value
FROM r WHERE rank <= 5
