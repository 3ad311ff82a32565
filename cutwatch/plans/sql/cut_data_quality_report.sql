-- Per arrival day, counts of cut lines with each kind of defect.
WITH c AS (
    SELECT *, CAST(loaded_at AS DATE) AS load_date,
           ROW_NUMBER() OVER (PARTITION BY ts, branch_id, product_id, order_id, qty, unit_price ORDER BY loaded_at) AS rn
    FROM cuts
)
SELECT load_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE branch_id IS NULL) AS null_branch,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS null_order,
       COUNT(*) FILTER (WHERE unit_price IS NULL) AS null_price,
       COUNT(*) FILTER (WHERE qty = 0) AS zero_qty,
       COUNT(*) FILTER (WHERE qty < 0) AS negative_qty,
       COUNT(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)) AS unknown_product,
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND branch_id IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM order_headers h WHERE h.order_id = c.order_id AND h.branch_id = c.branch_id)) AS no_header,
       COUNT(*) FILTER (WHERE rn > 1) AS repeated,
       COUNT(*) FILTER (WHERE loaded_at >= CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 32 HOUR) AS late
FROM c GROUP BY load_date
