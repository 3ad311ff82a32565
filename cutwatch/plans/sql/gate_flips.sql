-- Report dates whose 08:00 billing gate differs from the gate on final billing.
WITH d AS (SELECT CAST(x AS DATE) AS report_date FROM range(DATE '2025-01-02', DATE '2026-07-02', INTERVAL 1 DAY) t(x)),
pb AS (
    SELECT CAST(ts AS DATE) AS day, branch_id,
           ROUND(COALESCE(SUM(amount) FILTER (WHERE loaded_at < CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 32 HOUR), 0), 2) AS e,
           ROUND(COALESCE(SUM(amount), 0), 2) AS f,
           COUNT(*) FILTER (WHERE loaded_at >= CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 32 HOUR) AS late
    FROM billing WHERE branch_id IS NOT NULL GROUP BY 1, 2
), n AS (SELECT day, SUM(e) AS e, SUM(f) AS f, SUM(late) AS late FROM pb GROUP BY day),
g AS (
    SELECT d.report_date, CAST(COALESCE(n.e, 0) AS DECIMAL(20, 2)) AS early_net, CAST(COALESCE(n.f, 0) AS DECIMAL(20, 2)) AS final_net,
           COALESCE(n.late, 0) AS late_rows
    FROM d LEFT JOIN n ON n.day = d.report_date - 1
)
SELECT report_date, early_net, final_net, early_net <= 0 AND final_net > 0 AS missed, late_rows
FROM g WHERE (early_net > 0) <> (final_net > 0)
