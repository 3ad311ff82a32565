-- The month's detail lines (report date 2026-03-17) per sales rep, ranked by cut value.
WITH d AS (
    SELECT c.branch_id, c.order_id, h.status, c.qty AS cut_qty,
           upper(COALESCE(CAST(h.supervisor_id AS VARCHAR), '') || ' - ' || COALESCE(sp.name, '')) AS supervisor,
           COALESCE(CAST(h.rep_id AS VARCHAR), '') || ' - ' || COALESCE(rp.name, '') AS rep,
           ROUND(c.qty * c.unit_price, 2) AS cut_value
    FROM cuts c
    JOIN products p ON p.product_id = c.product_id
    JOIN stock s ON s.product_id = c.product_id AND s.branch_id = c.branch_id
    LEFT JOIN order_headers h ON h.order_id = c.order_id AND h.branch_id = c.branch_id
    LEFT JOIN supervisors sp ON sp.supervisor_id = h.supervisor_id
    LEFT JOIN reps rp ON rp.rep_id = h.rep_id
    WHERE c.order_id IS NOT NULL AND c.ts >= TIMESTAMP '2026-03-01' AND c.ts < TIMESTAMP '2026-03-18'
), g AS (
    SELECT rep, COUNT(*) AS lines, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT branch_id) AS branches,
           CAST(COALESCE(SUM(cut_value), 0) AS DECIMAL(20, 2)) AS cut_value
    FROM d GROUP BY 1
)
SELECT g.*, CAST(ROW_NUMBER() OVER (ORDER BY cut_value DESC, rep COLLATE C) AS INTEGER) AS rank FROM g
