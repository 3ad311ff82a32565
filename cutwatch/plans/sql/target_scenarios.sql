-- Every month's branch KPI judged against four targets.
WITH months AS (
    SELECT month, branch_id, round(coalesce(sum(cv), 0), 2) AS cut_value, round(coalesce(sum(amt), 0), 2) AS revenue
    FROM (
        SELECT strftime(ts, '%Y-%m') AS month, branch_id, qty * unit_price AS cv, NULL::DECIMAL(18, 6) AS amt FROM cuts
        UNION ALL
        SELECT strftime(ts, '%Y-%m'), branch_id, NULL, amount FROM billing
    )
    WHERE branch_id IS NOT NULL
    GROUP BY ALL
),
kpi AS (
    SELECT branch_id, cut_value, revenue, cut_value * 100.0 / nullif(revenue, 0) AS rate FROM months
    UNION ALL
    SELECT 'TOTAL', sum(cut_value), sum(revenue), round(sum(cut_value) * 100.0 / nullif(sum(revenue), 0), 2)
    FROM months GROUP BY month
)
SELECT
    t::DECIMAL(5, 2) AS target_pct,
    branch_id,
    count(*) AS months,
    count(*) FILTER (rate > t) AS above_months,
    count(*) FILTER (rate < t) AS below_months,
    count(*) FILTER (rate IS NULL OR rate = t) AS on_months,
    round(coalesce(sum(cut_value - revenue * t / 100) FILTER (rate > t), 0), 2)::DECIMAL(20, 2) AS excess_value
FROM kpi, (VALUES (0.02), (0.03), (0.04), (0.05)) targets(t)
GROUP BY t, branch_id
