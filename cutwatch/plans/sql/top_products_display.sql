-- Display form of the month's top five products per branch for report date 2026-03-17.
WITH top AS (
WITH s AS (
WITH t AS (
    SELECT branch_id, product_id, SUM(qty) AS cut_qty,
           CAST(ROUND(COALESCE(SUM(qty * unit_price), 0), 2) AS DECIMAL(18, 2)) AS cut_value,
           COUNT(DISTINCT order_id) AS order_count
    FROM cuts WHERE ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-03-18' AND order_id IS NOT NULL GROUP BY branch_id, product_id
)
SELECT t.branch_id, t.product_id, p.description, CAST(t.cut_qty AS DECIMAL(24, 3)) AS cut_qty, t.cut_value, t.order_count,
       s.on_hand, s.blocked, s.damaged
FROM t JOIN products p ON p.product_id = t.product_id
       JOIN stock s ON s.product_id = t.product_id AND s.branch_id = t.branch_id
), r AS (
    SELECT branch_id, product_id, description, cut_qty AS units, order_count AS orders, cut_value AS value,
           ROW_NUMBER() OVER (PARTITION BY branch_id ORDER BY cut_value DESC, product_id) AS rank
    FROM s WHERE description IS NOT NULL
)
SELECT branch_id, CAST(rank AS INTEGER) AS rank, product_id, description, units, orders, value FROM r WHERE rank <= 5

)
SELECT t.branch_id, COALESCE(l.label, t.branch_id) AS label, t.rank, t.product_id, t.description,
       CAST(COALESCE(round_even(t.units, 0), 0) AS BIGINT) AS units_shown, CAST(COALESCE(t.orders, 0) AS BIGINT) AS orders_shown,
       'R$ ' || translate(format('{:,.2f}', CAST(COALESCE(t.value, 0) AS DOUBLE)), ',.', '.,') AS value_text
FROM top t LEFT JOIN branch_labels l ON l.branch_id = t.branch_id
