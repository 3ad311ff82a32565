-- Daily cut rates against the branch's rates of the 28 days before.
WITH daily AS (
    SELECT cut_date, branch_id, round(coalesce(sum(cv), 0), 2) AS cut_value, round(coalesce(sum(amt), 0), 2) AS revenue
    FROM (
        SELECT ts::DATE AS cut_date, branch_id, qty * unit_price AS cv, NULL::DECIMAL(18, 6) AS amt FROM cuts
        UNION ALL
        SELECT ts::DATE, branch_id, NULL, amount FROM billing
    )
    WHERE branch_id IS NOT NULL AND cut_date BETWEEN '2025-01-01' AND '2026-06-30'
    GROUP BY ALL
),
rates AS (
    SELECT cut_date, branch_id, (cut_value * 100)::DOUBLE / revenue::DOUBLE AS rate_pct FROM daily WHERE revenue > 0
)
SELECT
    now.cut_date, now.branch_id, now.rate_pct, count(*) AS baseline_days, avg(old.rate_pct) AS baseline_mean,
    stddev_samp(old.rate_pct) AS baseline_sd,
    now.rate_pct > avg(old.rate_pct) + 3 * stddev_samp(old.rate_pct) AS is_unusual
FROM rates AS now
JOIN rates AS old ON old.branch_id = now.branch_id AND now.cut_date - old.cut_date BETWEEN 1 AND 28
GROUP BY now.cut_date, now.branch_id, now.rate_pct
HAVING count(*) >= 14
