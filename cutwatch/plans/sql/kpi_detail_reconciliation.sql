-- How each branch's month KPI cut value (report date 2026-03-17) splits into detail lines and left-out lines.
WITH c AS (
    SELECT c.*, COALESCE(c.qty * c.unit_price, 0) AS lv,
           EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) AS hp,
           EXISTS (SELECT 1 FROM stock s WHERE s.product_id = c.product_id AND s.branch_id = c.branch_id) AS hs
    FROM cuts c
    WHERE c.branch_id IS NOT NULL AND c.ts >= TIMESTAMP '2026-03-01' AND c.ts < TIMESTAMP '2026-03-18'
), s AS (
    SELECT branch_id,
           CAST(ROUND(SUM(lv), 2) AS DECIMAL(18, 2)) AS kpi_value,
           CAST(COALESCE(SUM(ROUND(lv, 2)) FILTER (WHERE order_id IS NOT NULL AND hp AND hs), 0) AS DECIMAL(18, 2)) AS detail_value,
           CAST(ROUND(COALESCE(SUM(lv) FILTER (WHERE order_id IS NULL), 0), 2) AS DECIMAL(18, 2)) AS no_order_value,
           CAST(ROUND(COALESCE(SUM(lv) FILTER (WHERE order_id IS NOT NULL AND NOT hp), 0), 2) AS DECIMAL(18, 2)) AS no_product_value,
           CAST(ROUND(COALESCE(SUM(lv) FILTER (WHERE order_id IS NOT NULL AND hp AND NOT hs), 0), 2) AS DECIMAL(18, 2)) AS no_stock_value
    FROM c GROUP BY branch_id
)
SELECT *, CAST(kpi_value - detail_value - no_order_value - no_product_value - no_stock_value AS DECIMAL(18, 2)) AS rounding_gap FROM s
