-- Per day and branch, the 08:00 next-morning figures against the final ones.
WITH u AS (
    SELECT CAST(ts AS DATE) AS d, branch_id, loaded_at, qty * unit_price AS cv, NULL::DECIMAL(18, 6) AS amt FROM cuts
    UNION ALL
    SELECT CAST(ts AS DATE), branch_id, loaded_at, NULL, amount FROM billing
), s AS (
    SELECT d AS cut_date, branch_id,
        CAST(ROUND(COALESCE(SUM(cv) FILTER (WHERE loaded_at < CAST(d AS TIMESTAMP) + INTERVAL 32 HOUR), 0), 2) AS DECIMAL(18, 2)) AS reported_cut_value,
        CAST(ROUND(COALESCE(SUM(cv), 0), 2) AS DECIMAL(18, 2)) AS final_cut_value,
        CAST(ROUND(COALESCE(SUM(amt) FILTER (WHERE loaded_at < CAST(d AS TIMESTAMP) + INTERVAL 32 HOUR), 0), 2) AS DECIMAL(18, 2)) AS reported_revenue,
        CAST(ROUND(COALESCE(SUM(amt), 0), 2) AS DECIMAL(18, 2)) AS final_revenue
    FROM u WHERE branch_id IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT *, CASE WHEN reported_revenue <> 0 THEN CAST(reported_cut_value AS DOUBLE) * 100 / CAST(reported_revenue AS DOUBLE) END AS reported_rate_pct,
              CASE WHEN final_revenue <> 0 THEN CAST(final_cut_value AS DOUBLE) * 100 / CAST(final_revenue AS DOUBLE) END AS final_rate_pct
    FROM s
)
SELECT *, (CASE WHEN reported_rate_pct > 0.03 THEN 'A' WHEN reported_rate_pct < 0.03 THEN 'B' ELSE 'O' END)
       <> (CASE WHEN final_rate_pct > 0.03 THEN 'A' WHEN final_rate_pct < 0.03 THEN 'B' ELSE 'O' END) AS status_changed
FROM r
