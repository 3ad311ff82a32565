-- Branch KPI and TOTAL for every day from 2025-01-01 to 2026-06-30.
WITH p AS (
    SELECT CAST(x AS DATE) AS cut_date, x AS s, x + INTERVAL 1 DAY AS e
    FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) t(x)
), c AS (
    SELECT p.cut_date, x.branch_id, SUM(x.qty * x.unit_price) AS v FROM p JOIN cuts x ON x.ts >= p.s AND x.ts < p.e
    GROUP BY ALL
), b AS (
    SELECT p.cut_date, x.branch_id, SUM(x.amount) AS v FROM p JOIN billing x ON x.ts >= p.s AND x.ts < p.e
    GROUP BY ALL
), br AS (
    SELECT cut_date, branch_id FROM c UNION SELECT cut_date, branch_id FROM b
), r AS (
    SELECT br.*, CAST(ROUND(COALESCE(c.v, 0), 2) AS DECIMAL(18, 2)) AS cut_value,
           CAST(ROUND(COALESCE(b.v, 0), 2) AS DECIMAL(18, 2)) AS revenue
    FROM br LEFT JOIN c USING (cut_date, branch_id) LEFT JOIN b USING (cut_date, branch_id)
    WHERE br.branch_id IS NOT NULL
), k AS (
    SELECT *, CASE WHEN revenue <> 0 THEN CAST(cut_value AS DOUBLE) * 100 / CAST(revenue AS DOUBLE) END AS rate_pct FROM r
)
, t AS (
    SELECT p.cut_date, CAST(SUM(r.cut_value) AS DECIMAL(18, 2)) AS cut_value, CAST(SUM(r.revenue) AS DECIMAL(18, 2)) AS revenue
    FROM p LEFT JOIN r USING (cut_date) GROUP BY ALL
), tk AS (
    SELECT *, CASE WHEN revenue <> 0 THEN CAST(cut_value AS DOUBLE) * 100 / CAST(revenue AS DOUBLE) END AS rate_pct FROM t
)
SELECT cut_date, branch_id, cut_value, revenue, rate_pct, rate_pct - 0.03 AS deviation_pct,
       CASE WHEN rate_pct > 0.03 THEN 'ABOVE' WHEN rate_pct < 0.03 THEN 'BELOW' ELSE 'ON' END AS status
FROM k
UNION ALL
SELECT cut_date, 'TOTAL', cut_value, revenue, rate_pct, rate_pct - 0.03,
       CASE WHEN ROUND(rate_pct, 2) > 0.03 THEN 'ABOVE' WHEN ROUND(rate_pct, 2) < 0.03 THEN 'BELOW' ELSE 'ON' END
FROM tk
