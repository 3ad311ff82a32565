-- Combinations of branch, product, rep and status that hold a tenth or more of the rate's change from 2026-02 to 2026-03.
WITH r AS (
    SELECT CAST(SUM(amount) FILTER (WHERE ts >= TIMESTAMP '2026-03-01') AS DOUBLE) AS now,
           CAST(SUM(amount) FILTER (WHERE ts < TIMESTAMP '2026-03-01') AS DOUBLE) AS before
    FROM billing WHERE branch_id IS NOT NULL AND ts >= TIMESTAMP '2026-02-01' AND ts < TIMESTAMP '2026-04-01'
), l AS (
    SELECT c.branch_id, c.product_id, h.rep_id, h.status, c.ts >= TIMESTAMP '2026-03-01' AS is_now, c.qty * c.unit_price AS v
    FROM cuts c LEFT JOIN order_headers h ON h.order_id = c.order_id AND h.branch_id = c.branch_id
    WHERE c.branch_id IS NOT NULL AND c.ts >= TIMESTAMP '2026-02-01' AND c.ts < TIMESTAMP '2026-04-01'
), g AS (
    SELECT branch_id, product_id, rep_id, status, GROUPING(branch_id) AS b, GROUPING(product_id) AS p, GROUPING(rep_id) AS e, GROUPING(status) AS s,
           CAST(COALESCE(SUM(v) FILTER (WHERE is_now), 0) AS DOUBLE) * 100 / (SELECT now FROM r)
           - CAST(COALESCE(SUM(v) FILTER (WHERE NOT is_now), 0) AS DOUBLE) * 100 / (SELECT before FROM r) AS contribution
    FROM l GROUP BY CUBE (branch_id, product_id, rep_id, status)
), w AS (SELECT contribution AS whole FROM g WHERE b + p + e + s = 4)
SELECT concat_ws(',', CASE WHEN b = 0 THEN 'branch_id' END, CASE WHEN p = 0 THEN 'product_id' END,
                 CASE WHEN e = 0 THEN 'rep_id' END, CASE WHEN s = 0 THEN 'status' END) AS level,
       branch_id, product_id, rep_id, status, ROUND(contribution, 12) AS contribution, ROUND(contribution / whole, 9) AS share
FROM g, w WHERE b + p + e + s < 4 AND ABS(contribution / whole) >= 0.1
