-- Per branch and month, days whose daily cut rate was above, below or on target, from 2025-01-01 to 2026-06-30.
WITH u AS (
    SELECT CAST(ts AS DATE) AS d, branch_id, qty * unit_price AS cv, NULL::DECIMAL(18, 6) AS amt FROM cuts
    WHERE ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-07-01'
    UNION ALL SELECT CAST(ts AS DATE), branch_id, NULL, amount FROM billing
    WHERE ts >= TIMESTAMP '2025-01-01' AND ts < TIMESTAMP '2026-07-01'
), s AS (
    SELECT d, branch_id, ROUND(COALESCE(SUM(cv), 0), 2) AS cut_value, ROUND(COALESCE(SUM(amt), 0), 2) AS revenue
    FROM u WHERE branch_id IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, CASE WHEN revenue <> 0 THEN CAST(cut_value AS DOUBLE) * 100 / CAST(revenue AS DOUBLE) END AS rate FROM s
)
SELECT strftime(d, '%Y-%m') AS month, branch_id, COUNT(*) AS days,
       COUNT(*) FILTER (WHERE rate > 0.03) AS above_days, COUNT(*) FILTER (WHERE rate < 0.03) AS below_days,
       COUNT(*) FILTER (WHERE rate IS NULL OR rate = 0.03) AS on_days, COUNT(*) FILTER (WHERE revenue = 0) AS no_revenue_days,
       arg_max(d, (rate, -epoch(d))) FILTER (WHERE rate IS NOT NULL) AS worst_day
FROM r GROUP BY 1, 2
