-- Per branch and weekday (1 = Monday), cut value, revenue, rate and days with rows over the whole span.
WITH u AS (
    SELECT CAST(ts AS DATE) AS d, branch_id, qty * unit_price AS cv, NULL::DECIMAL(18, 6) AS amt FROM cuts
    UNION ALL SELECT CAST(ts AS DATE), branch_id, NULL, amount FROM billing
), s AS (
    SELECT branch_id, CAST(isodow(d) AS INTEGER) AS weekday,
           CAST(ROUND(COALESCE(SUM(cv), 0), 2) AS DECIMAL(20, 2)) AS cut_value,
           CAST(ROUND(COALESCE(SUM(amt), 0), 2) AS DECIMAL(20, 2)) AS revenue, COUNT(DISTINCT d) AS days
    FROM u WHERE branch_id IS NOT NULL GROUP BY 1, 2
)
SELECT branch_id, weekday, cut_value, revenue,
       CASE WHEN revenue <> 0 THEN CAST(cut_value AS DOUBLE) * 100 / CAST(revenue AS DOUBLE) END AS rate_pct, days
FROM s
