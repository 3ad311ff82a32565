-- Branch KPI and TOTAL of every day of which a row arrived on 2026-03-17, from all rows loaded by its end.
WITH f AS (
    SELECT CAST(ts AS DATE) AS cut_date, branch_id, loaded_at, qty * unit_price AS cv, NULL::DECIMAL(18, 6) AS amt FROM cuts
    UNION ALL
    SELECT CAST(ts AS DATE), branch_id, loaded_at, NULL, amount FROM billing
), p AS (
    SELECT DISTINCT cut_date FROM f WHERE CAST(loaded_at AS DATE) = DATE '2026-03-17'
), r AS (
    SELECT cut_date, branch_id, CAST(ROUND(COALESCE(SUM(cv), 0), 2) AS DECIMAL(18, 2)) AS cut_value,
           CAST(ROUND(COALESCE(SUM(amt), 0), 2) AS DECIMAL(18, 2)) AS revenue
    FROM p JOIN f USING (cut_date)
    WHERE branch_id IS NOT NULL AND loaded_at < TIMESTAMP '2026-03-18' GROUP BY ALL
), k AS (
    SELECT *, CASE WHEN revenue <> 0 THEN CAST(cut_value AS DOUBLE) * 100 / CAST(revenue AS DOUBLE) END AS rate_pct FROM r
), t AS (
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
