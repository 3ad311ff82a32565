-- Month-to-date branch cut value, revenue and rate for every day from 2025-01-01 to 2026-06-30.
WITH p AS (
    SELECT CAST(x AS DATE) AS day, date_trunc('month', x) AS s, x + INTERVAL 1 DAY AS e
    FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(x)
), c AS (
    SELECT p.day, x.branch_id, SUM(x.qty * x.unit_price) AS v FROM p JOIN cuts x ON x.ts >= p.s AND x.ts < p.e
    GROUP BY ALL
), b AS (
    SELECT p.day, x.branch_id, SUM(x.amount) AS v FROM p JOIN billing x ON x.ts >= p.s AND x.ts < p.e
    GROUP BY ALL
), br AS (
    SELECT day, branch_id FROM c UNION SELECT day, branch_id FROM b
), r AS (
    SELECT br.*, CAST(ROUND(COALESCE(c.v, 0), 2) AS DECIMAL(18, 2)) AS cut_value,
           CAST(ROUND(COALESCE(b.v, 0), 2) AS DECIMAL(18, 2)) AS revenue
    FROM br LEFT JOIN c USING (day, branch_id) LEFT JOIN b USING (day, branch_id)
    WHERE br.branch_id IS NOT NULL
), k AS (
    SELECT *, CASE WHEN revenue <> 0 THEN CAST(cut_value AS DOUBLE) * 100 / CAST(revenue AS DOUBLE) END AS rate_pct FROM r
)
SELECT day, branch_id, cut_value AS mtd_cut_value, revenue AS mtd_revenue, rate_pct,
       CASE WHEN rate_pct > 0.03 THEN 'ABOVE' WHEN rate_pct < 0.03 THEN 'BELOW' ELSE 'ON' END AS status
FROM k
