-- The report month's branch cut KPI for report date 2026-03-17 (month so far), with the TOTAL row.
WITH c AS (
    SELECT branch_id, SUM(qty * unit_price) AS v FROM cuts WHERE ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-03-18' GROUP BY branch_id
), b AS (
    SELECT branch_id, SUM(amount) AS v FROM billing WHERE ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-03-18' GROUP BY branch_id
), br AS (
    SELECT branch_id FROM cuts WHERE ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-03-18' UNION SELECT branch_id FROM billing WHERE ts >= TIMESTAMP '2026-03-01' AND ts < TIMESTAMP '2026-03-18'
), r AS (
    SELECT br.branch_id,
           CAST(ROUND(COALESCE(c.v, 0), 2) AS DECIMAL(18, 2)) AS cut_value,
           CAST(ROUND(COALESCE(b.v, 0), 2) AS DECIMAL(18, 2)) AS revenue
    FROM br LEFT JOIN c ON c.branch_id = br.branch_id LEFT JOIN b ON b.branch_id = br.branch_id
    WHERE br.branch_id IS NOT NULL
), k AS (
    SELECT *, CASE WHEN revenue <> 0 THEN CAST(cut_value AS DOUBLE) * 100 / CAST(revenue AS DOUBLE) END AS rate_pct FROM r
), t AS (
    SELECT CAST(SUM(cut_value) AS DECIMAL(18, 2)) AS cut_value, CAST(SUM(revenue) AS DECIMAL(18, 2)) AS revenue FROM r
), tk AS (
    SELECT *, CASE WHEN revenue <> 0 THEN CAST(cut_value AS DOUBLE) * 100 / CAST(revenue AS DOUBLE) END AS rate_pct FROM t
)
SELECT branch_id, cut_value, revenue, rate_pct, rate_pct - 0.03 AS deviation_pct,
       CASE WHEN rate_pct > 0.03 THEN 'ABOVE' WHEN rate_pct < 0.03 THEN 'BELOW' ELSE 'ON' END AS status
FROM k
UNION ALL
SELECT 'TOTAL', cut_value, revenue, rate_pct, rate_pct - 0.03,
       CASE WHEN ROUND(rate_pct, 2) > 0.03 THEN 'ABOVE' WHEN ROUND(rate_pct, 2) < 0.03 THEN 'BELOW' ELSE 'ON' END
FROM tk
