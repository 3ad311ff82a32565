-- Products in a branch's monthly top five (2025-01 to 2026-06) in at least three months, with their longest run.
WITH t AS (
    SELECT year(ts) * 12 + month(ts) AS mi, branch_id, product_id,
           CAST(ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS DECIMAL(18, 2)) AS value
    FROM cuts WHERE order_id IS NOT NULL AND ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-07-01' GROUP BY 1, 2, 3
), s AS (
    SELECT t.* FROM t JOIN products p ON p.product_id = t.product_id
    JOIN stock s ON s.product_id = t.product_id AND s.branch_id = t.branch_id WHERE p.description IS NOT NULL
), top AS (
    SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY mi, branch_id ORDER BY value DESC, product_id) AS rank FROM s) WHERE rank <= 5
), isl AS (
    SELECT *, mi - ROW_NUMBER() OVER (PARTITION BY branch_id, product_id ORDER BY mi) AS island FROM top
), runs AS (SELECT branch_id, product_id, island, COUNT(*) AS run FROM isl GROUP BY 1, 2, 3)
SELECT t.branch_id, t.product_id, COUNT(*) AS months_in_top,
       printf('%04d-%02d', (MIN(mi) - 1) // 12, (MIN(mi) - 1) % 12 + 1) AS first_month,
       printf('%04d-%02d', (MAX(mi) - 1) // 12, (MAX(mi) - 1) % 12 + 1) AS last_month,
       CAST(MIN(rank) AS INTEGER) AS best_rank, CAST(SUM(value) AS DECIMAL(20, 2)) AS total_value,
       CAST((SELECT MAX(run) FROM runs r WHERE r.branch_id = t.branch_id AND r.product_id = t.product_id) AS INTEGER) AS longest_run
FROM top t GROUP BY 1, 2 HAVING COUNT(*) >= 3
